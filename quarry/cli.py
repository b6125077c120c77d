"""Run one job over a folder of tables and write its results.

    python -m quarry.cli JOB DATA_DIR OUT_DIR

The result table is always written to OUT_DIR/result (Parquet); jobs with a
conventional output format also write it (text reports, tab-separated splits,
per-user lists, stored images, vocabularies) under OUT_DIR.
"""

from __future__ import annotations

import argparse
import importlib

from quarry.session import build_session
from quarry.sources import sinks

# job name -> module in quarry.plans (or quarry.streaming) that defines it
MODULES = {
    **{n: "quarry.plans.text_stats" for n in [
        "line_tokens", "word_count", "line_bigrams", "distinct_bigram_count", "top_ten_bigrams",
        "next_word_probability", "approx_distinct_bigram_count", "approx_top_bigrams", "book_distinctive_words", "next_word_unseen_books"]},
    **{n: "quarry.plans.films" for n in [
        "movie_genres", "current_ratings", "ratings_load_order", "enrich_ratings", "genre_profile", "genre_affinity",
        "rating_block_folds", "rating_user_holdout", "rating_prompt_films", "personal_ratings_validate",
        "new_ratings_merge", "audience_segments", "segment_reports", "rating_user_holdout_capped"]},
    **{n: "quarry.streaming.jobs" for n in ["word_count_stream", "ratings_stream_upsert", "genre_profile_stream"]},
    **{n: "quarry.plans.recommend" for n in [
        "als_iteration_sweep", "als_rank_sweep", "als_validation_accuracy", "recommend_unseen_titles", "similar_films"]},
    **{n: "quarry.plans.census" for n in [
        "census_value_counts", "census_histograms", "census_approx_quantiles", "census_holdout_split",
        "census_clean_encode", "census_standardize"]},
    **{n: "quarry.plans.census_models" for n in [
        "census_split_size_sweep", "census_svm_sweep", "census_svm_final", "census_saved_model_scoring", "census_svm_calibrated",
        "census_adaboost_sweep", "census_adaboost_final"]},
    **{n: "quarry.plans.spectra" for n in [
        "spectra_labelled", "spectra_tree_sweep", "spectra_forest_sweep", "spectra_final_models",
        "spectra_feature_importance"]},
    **{n: "quarry.plans.access_profile" for n in [
        "access_class_balance", "access_value_counts", "access_histograms", "access_pair_density",
        "access_correlations", "access_one_hot", "access_cross_features", "access_approx_distinct_codes",
        "access_stratified_folds", "model_roc_curve", "model_roc_auc", "access_rank_blend",
        "access_crossed_value_counts", "access_blend_weights"]},
    **{n: "quarry.plans.access_models" for n in [
        "access_boosted_predictions", "access_forest_predictions", "access_ensemble"]},
    **{n: "quarry.plans.access_search" for n in [
        "access_logistic_starter", "access_forward_selection", "access_crossed_logistic", "access_boosted_search",
        "access_forest_grid_search", "access_svm_search", "access_cross_validated_auc", "access_feature_importance"]},
    **{n: "quarry.plans.images" for n in ["image_pixels", "palette_extraction", "palette_compression"]},
}


def _extra_outputs(spark, job: str, result, data_dir: str, out: str) -> None:
    from quarry.sources.tables import read_table

    if job == "word_count":
        sinks.write_word_counts(result, f"{out}/word_counts")
    elif job == "line_tokens":
        sinks.write_token_table(result, f"{out}/tokens")
    elif job == "distinct_bigram_count":
        sinks.write_count(result, f"{out}/count")
    elif job == "top_ten_bigrams":
        sinks.write_top_pairs(result, f"{out}/top_ten")
    elif job == "next_word_probability":
        sinks.write_probability_report(result, f"{out}/report")
    elif job == "rating_block_folds":
        sinks.write_block_folds(result, f"{out}/folds")
    elif job == "rating_user_holdout":
        sinks.write_user_holdout(result, f"{out}/holdout")
    elif job == "personal_ratings_validate":
        sinks.write_answers(result, f"{out}/quarantine", f"{out}/ratings_by_user")
    elif job == "audience_segments":
        sinks.write_segment_reports(result, f"{out}/reports")
    elif job == "recommend_unseen_titles":
        sinks.write_title_lists(result, f"{out}/titles")
    elif job == "palette_compression":
        sinks.write_images(result, read_table(spark, data_dir, "images"), f"{out}/images")
    elif job == "access_one_hot":
        from quarry.plans.access_profile import fit_vocabulary
        from quarry.sources.tables import ACCESS_FEATURES
        sinks.write_table(fit_vocabulary(read_table(spark, data_dir, "access_log"), ACCESS_FEATURES),
                          f"{out}/vocabulary")
    elif job in ("access_rank_blend", "access_boosted_predictions", "access_forest_predictions", "access_ensemble"):
        from quarry.sources.sinks import write_scores
        write_scores(result, f"{out}/scores_csv", "Id", "Action")
    elif job == "access_logistic_starter":
        from quarry.sources.sinks import write_scores
        write_scores(result, f"{out}/scores_csv", "id", "ACTION", digits=6)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Run one quarry job and write its results.")
    parser.add_argument("job", choices=sorted(MODULES))
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default=None, help="Spark master for a new local session, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master) if args.master else build_session()
    job = getattr(importlib.import_module(MODULES[args.job]), args.job)
    result = job(spark, args.data_dir)
    sinks.write_table(result, f"{args.out_dir}/result")
    _extra_outputs(spark, args.job, result, args.data_dir, args.out_dir)


if __name__ == "__main__":
    main()
