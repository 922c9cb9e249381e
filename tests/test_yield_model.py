import math

from pyspark.ml.functions import vector_to_array

from campuslens.plans import yield_model as ym
from campuslens.sources.schemas import APPLICATIONS
from campuslens.sources.tables import Tables


def _held_out_metrics(model, test):
    rows = (model.transform(test).select("label", vector_to_array("probability")[1].alias("p")).collect())
    base = sum(r.label for r in rows) / len(rows)
    eps = 1e-9
    ll = -sum(r.label * math.log(max(r.p, eps)) + (1 - r.label) * math.log(max(1 - r.p, eps)) for r in rows)
    ll_base = -sum(r.label * math.log(base) + (1 - r.label) * math.log(1 - base) for r in rows)
    return base, sum(r.p for r in rows) / len(rows), ll / len(rows), ll_base / len(rows)


def test_scores_every_offer_and_is_calibrated_on_held_out(spark, data_dirs):
    t = Tables(spark, data_dirs["sf0.01"])
    features = ym.application_features(t.applications)
    offers = t.applications.filter("offer_flag = 1").select("application_id").distinct().count()
    assert features.count() == offers
    model, _ = ym.train_yield_model(features)
    test = ym.holdout(features)[1]
    base, mean_p, ll, ll_base = _held_out_metrics(model, test)
    # the tables carry little signal for enrolment, so the model must at least be calibrated:
    # mean prediction within three standard errors of the held-out rate, log loss near the base rate's
    assert abs(mean_p - base) < 3 * math.sqrt(base * (1 - base) / test.count())
    assert ll <= ll_base + 0.05
    rows = ym.enrollment_yield_model(t.applications).collect()
    assert len(rows) == offers and all(0.0 <= r.p_enroll <= 1.0 for r in rows)


def test_learns_a_planted_signal(spark):
    # made-up applications: merit scholars always enrol, others never do
    names = APPLICATIONS.fieldNames()
    rows = []
    for i in range(400):
        merit = "Y" if i % 2 else "N"
        r = dict.fromkeys(names)
        r.update(export_row=i, application_id=i, student_id=i, application_term=1248, applicant_type="First-Year",
                 degree_level="BACH", program_code="ECONO-BS", test_id="-", test_component="-",
                 offered_waitlist_flag="N", offer_flag=1, enrollment_flag="Y" if merit == "Y" else "N",
                 merit_scholar_flag=merit, honors_scholar_flag="N", citizenship_country="United States")
        rows.append(tuple(r[n] for n in names))
    apps = spark.createDataFrame(rows, APPLICATIONS)
    model, auc = ym.train_yield_model(ym.application_features(apps))
    assert auc > 0.95
