"""Queries compared with the same results stated in DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from mindlake.plans import intake, literature, live, neuro, statistics
from mindlake.sources.tables import INPUT_TABLES
from tests.helpers import duckdb_rows, normalized_rows

CASES = [
    (intake.select_mri_files, intake.FIRST_MRI_FILES_SQL),
    (intake.select_eeg_files, intake.FIRST_EEG_FILES_SQL),
    (intake.resolve_archive_links, intake.ARCHIVE_LINKS_SQL),
    (intake.exclude_landed_datasets, intake.UNLANDED_DATASETS_SQL),
    (neuro.extract_path_fields, neuro.PATH_FIELDS_SQL),
    (literature.paper_keywords, literature.PAPER_KEYWORDS_SQL),
    (statistics.invalid_numeric_cells, statistics.INVALID_NUMERIC_CELLS_SQL),
    (live.tag_canonical_mentions, live.MENTION_TAGS_SQL),
    (live.batch_mention_counts, live.MENTION_COUNTS_SQL),
    (live.live_mention_counts, live.MENTION_COUNTS_SQL),
    (live.rank_live_mentions, live.RANKED_MENTIONS_SQL),
    (live.distinct_post_mention_counts, live.DISTINCT_POST_MENTIONS_SQL),
    (live.hourly_mention_counts, live.HOURLY_MENTIONS_SQL),
    (live.mention_cooccurrence, live.MENTION_PAIRS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, query, sql, scale):
    root = f"{data_root}/{scale}" if scale != "odd" else f"{data_root.rstrip('/')}/odd"
    got = normalized_rows(query(spark, root).collect())
    want = normalized_rows(duckdb_rows(root, sql, INPUT_TABLES))
    assert len(got) == len(want)
    assert got == want
