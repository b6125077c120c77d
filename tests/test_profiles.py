import pytest

from quarry.plans import access_profile, check_sql
from tests.conftest import assert_same_rows, duck, sf_dir

ACCESS = ["access_class_balance", "access_value_counts", "access_histograms", "access_pair_density",
          "access_correlations", "access_one_hot", "access_cross_features", "access_approx_distinct_codes",
          "access_stratified_folds", "model_roc_curve", "model_roc_auc", "access_rank_blend",
          "access_crossed_value_counts", "access_blend_weights"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ACCESS)
def test_access_jobs_match_sql(spark, job, scale):
    d = sf_dir(scale)
    assert_same_rows(getattr(access_profile, job)(spark, d), duck(check_sql(job), d))
