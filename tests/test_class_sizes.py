
from campuslens.plans import class_sizes as cs
from tests.oracle import rows_of


def test_matrix_laws(spark, sf001):
    m = rows_of(cs.class_size_transition_matrix_job(spark, sf001))
    assert len(m) == 64
    summary = rows_of(cs.class_size_change_summary_job(spark, sf001))[0]
    assert sum(r[2] for r in m) == summary[0]
    assert summary[1] + summary[2] + summary[3] == summary[0]
    net = rows_of(cs.class_size_net_movement_job(spark, sf001))
    assert sum(r[3] for r in net) == 0


def test_bands_rank_not_text_order(spark):
    rows = [(1, 1238, "Math 101  ", "100+"), (2, 1238, "Math 101", "2-9"),
            (3, 1248, " Math 101", "50-99"), (4, 1248, None, "2-9"),
            (5, 1238, "Art 1", None), (6, 1248, "Art 1", "10-19")]
    df = spark.createDataFrame(rows, "section_row_id long, term_code int, class_title string, class_size_band string")
    pairs = {r[0]: (r[1], r[2]) for r in rows_of(cs.band_pairs(df))}
    assert pairs == {"Math 101": ("100+", "50-99")}
    pivot = {r[0]: (r[1], r[2]) for r in rows_of(cs.class_band_pivot(df))}
    assert pivot == {"Math 101": ("100+", "50-99"), "Art 1": (None, "10-19")}
