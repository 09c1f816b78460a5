import pytest
from souk.plans import buyers as B
from souk.plans import changes as C
from souk.plans import marts as M
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("job, sql", [
    (B.repeat_purchase_cohorts, B.REPEAT_PURCHASE_COHORTS_SQL),
    (B.buyer_rfm_scores, B.BUYER_RFM_SCORES_SQL),
    (M.seller_shipping_punctuality, M.SELLER_SHIPPING_PUNCTUALITY_SQL),
    (M.complaint_words, M.COMPLAINT_WORDS_SQL),
])
def test_jobs_match_sql(spark, data_dir, duck, odd_dir, duck_odd, job, sql):
    assert_matches_sql(job(spark, data_dir), duck, sql)
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql)


def test_places_are_standardized_once(spark, data_dir, duck):
    found = C.standardize_locations(spark, data_dir)
    assert found.where("updated_at IS NULL").isEmpty() and not found.isEmpty()
    assert_matches_sql(found.drop("updated_at"), duck, C.STANDARDIZE_LOCATIONS_SQL)
