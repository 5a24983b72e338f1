"""DuckDB statements that state what some jobs return, read from the .sql files
beside the jobs. Statements over the clean table are prefixed with the clean
table's own statement as a common table expression."""

from __future__ import annotations

import importlib.resources

# Statements that read the clean study table as ``clean_tracks``.
_ON_CLEAN = (
    "period_stats",
    "yearly_means",
    "period_bucket",
    "decade_bucket",
    "period_dispersion",
    "era_summary",
    "cohens_d",
    "pearson_matrix",
    "table_summary",
    "mean_change",
    "variance_change",
    "box_stats",
    "artist_year_activity",
    "split_by_cutoff",
    "genre_profile",
    "feature_drift_by_artist",
)
# Statements that read the typed export (1980-2025) as ``typed_tracks``.
_ON_TYPED = (
    "drop_incomplete",
    "dedup_keep_first",
    "clip_ranges",
    "fill_trim_text",
    "impute_scoped_median",
    "replace_out_of_range",
)
# Statements that read the export's numeric columns as ``coerced``.
_ON_COERCED = ("filter_year_range",)
# Jobs that return what another job's statement states.
SAME_AS = {
    "dedup_candidates": "dedup_candidates_first",
    "join_names": "join_artist_names",
    "backfill_column": "fix_popularity",
}
# Statements that read only the raw tables.
_ON_RAW = (
    "clean_tracks",
    "coerce_numeric",
    "prepare_history",
    "year_from_prefix",
    "dedup_candidates_first",
    "dedup_candidates_last",
    "filter_release_year",
    "fix_popularity",
    "top_n_per_year",
    "join_artist_names",
    "to_list_literal",
    "track_versions",
    "provider_agreement",
    "recent_track_quality",
)


def read_sql(name: str) -> str:
    return importlib.resources.files("trackscope.plans").joinpath(f"{name}.sql").read_text()


def with_clean(body: str) -> str:
    """Prefix a statement with the clean table as a common table expression."""
    return with_table(body, "clean_tracks", "clean_tracks")


def with_table(body: str, name: str, source: str) -> str:
    """Prefix a statement with another statement's rows as the common table expression ``name``."""
    lines = body.splitlines()
    comments = [line for line in lines if line.startswith("--")]
    rest = "\n".join(line for line in lines if not line.startswith("--")).lstrip()
    head = f"WITH {name} AS (\n{read_sql(source)}\n)"
    if rest.upper().startswith("WITH "):
        return "\n".join(comments + [head + ",", rest[5:]])
    return "\n".join(comments + [head, rest])


def statements() -> dict[str, str]:
    out = {}
    for name in _ON_RAW:
        if importlib.resources.files("trackscope.plans").joinpath(f"{name}.sql").is_file():
            out[name] = read_sql(name)
    for name in _ON_CLEAN:
        if importlib.resources.files("trackscope.plans").joinpath(f"{name}.sql").is_file():
            out[name] = with_clean(read_sql(name))
    for name in _ON_TYPED:
        out[name] = with_table(read_sql(name), "typed_tracks", "typed_tracks")
    for name in _ON_COERCED:
        out[name] = with_table(read_sql(name), "coerced", "coerce_numeric")
    for name, same in SAME_AS.items():
        out[name] = out[same]
    return out
