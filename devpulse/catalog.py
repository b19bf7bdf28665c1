"""Every query by its name. A query takes a session and a data folder, and returns a DataFrame."""

from __future__ import annotations

from devpulse.graphs import renames
from devpulse.graphs import tags as tag_graph
from devpulse.models import classifiers, forecast, suggestions
from devpulse.models import repos as repo_models
from devpulse.plans import (
    backfill,
    correlation,
    dashboard,
    exports,
    popular_repos,
    release,
    repo_activity,
    repo_history,
    retirement,
    run_all,
)
from devpulse.plans import questions as question_loads
from devpulse.quality import landed, polling, rejects, stored
from devpulse.reports import (
    commits,
    estimates,
    languages,
    questions,
    repos,
    selections,
    tags,
)
from devpulse.streaming import alerts, scores
from devpulse.streaming import questions as question_streams
from devpulse.streaming import repos as repo_streams

QUERY_GROUPS = {
    "Jobs": (
        popular_repos.job_popular_repos,
        repo_activity.job_repo_activity,
        question_loads.job_question_refresh,
        question_loads.job_load_question_csv,
        correlation.job_language_correlation,
        dashboard.job_dashboard,
        dashboard.job_dashboard_by_tag,
        run_all.job_run_all,
        backfill.job_weekly_backfill,
        question_loads.merge_question_upsert,
        repo_history.assign_repo_ids,
        repo_history.repo_history_versions,
        exports.search_items_from_files,
        exports.question_csv_export,
        exports.archive_snapshots_by_day,
        retirement.job_retire_gone_repos,
        release.job_publish_tables,
    ),
    "Data quality": (
        rejects.rejected_responses,
        rejects.skipped_repos,
        rejects.question_csv_rejects,
        landed.check_key_conflicts,
        landed.question_run_audit,
        landed.payload_field_drift,
        landed.request_outages,
        landed.request_retries,
        stored.check_required_columns,
        stored.check_table_keys,
        stored.check_derived_columns,
        stored.language_map_coverage,
        polling.landing_delays,
        polling.detail_poll_agreement,
    ),
    "Reports": (
        selections.top_repos_per_language,
        selections.recently_active_repos,
        selections.newest_questions_per_tag,
        languages.avg_activity_by_language,
        languages.correlation_by_any_tag,
        languages.stars_questions_correlation,
        languages.star_concentration,
        languages.weekly_repo_growth,
        languages.weekly_language_stars,
        languages.repo_language_moves,
        repos.activity_rank_in_language,
        repos.repo_activity_trend,
        repos.stale_popular_repos,
        repos.popular_list_turnover,
        repos.weekly_star_gainers,
        repos.owner_rollup,
        commits.weekly_commit_series,
        commits.commit_revisions,
        commits.repo_commit_streaks,
        commits.commit_spikes,
        commits.weekly_commits_vs_questions,
        commits.commit_question_lag_correlation,
        questions.question_cube,
        questions.time_to_first_answer,
        questions.answer_survival,
        questions.unanswered_backlog,
        tags.tag_statistics,
        tags.trending_tags,
        tags.question_retagging,
        tags.tag_pair_lift,
        tags.frequent_tag_sets,
    ),
    "Estimates": (
        estimates.approx_distinct_questions,
        estimates.approx_rolling_active_repos,
        estimates.approx_star_quantiles,
        estimates.approx_heavy_tag_pairs,
        estimates.approx_unstored_questions,
    ),
    "Graphs": (
        tag_graph.tag_pagerank,
        tag_graph.tag_families,
        tag_graph.tag_language_roots,
        tag_graph.tag_communities,
        renames.repo_rename_chains,
        renames.repos_by_current_name,
    ),
    "Models": (
        classifiers.predict_question_answered,
        classifiers.predict_question_language,
        suggestions.suggest_question_tags,
        forecast.forecast_weekly_questions,
        repo_models.fit_star_model,
        repo_models.cluster_repo_activity,
    ),
    "Streams": (
        repo_streams.stream_popular_insert,
        repo_streams.stream_repo_upsert,
        scores.stream_activity_scores,
        repo_streams.stream_language_totals,
        question_streams.stream_new_questions,
        question_streams.stream_daily_tag_counts,
        question_streams.stream_question_progress,
        alerts.stream_failure_alerts,
    ),
}

QUERIES = {query.__name__: query for group in QUERY_GROUPS.values() for query in group}

STREAMS = {
    stream.name: stream
    for stream in (
        repo_streams.PopularInsert,
        repo_streams.RepoUpsert,
        scores.ActivityScores,
        repo_streams.LanguageTotals,
        question_streams.NewQuestions,
        question_streams.DailyTagCounts,
        question_streams.QuestionProgress,
        alerts.FailureAlerts,
    )
}
