import tempfile

from campuslens.plans.errors import land_downloads


def test_a_reload_replaces_all_sections_of_its_download(spark):
    path = tempfile.mkdtemp(prefix="downloads-") + "/sections"
    rows = lambda *specs: spark.createDataFrame(specs, "download_tag string, err_code string, socsec1 string")
    land_downloads(rows(("t1", "E1", "a"), ("t1", "E2", "b"), ("t2", "E1", "c"), (None, "E1", "d")), path)
    landed = land_downloads(rows(("t1", "E1", "x"), ("t1", None, "y")), path)
    assert sorted(map(tuple, landed.collect()), key=str) == sorted(
        [("t1", "E1", "x"), ("t1", None, "y"), ("t2", "E1", "c"), (None, "E1", "d")], key=str)
