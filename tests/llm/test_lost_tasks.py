"""Test multi-stage operators under cluster conditions: task retries and no broadcast joins."""

import pytest

from ridetime.llm import (
    language,
    mixing,
    near_duplicates,
    queries,
    repeated_lines,
    sharding,
)
from ridetime.relations import BROADCAST_LIMIT
from tests.faults import inject_task_failures
from tests.llm import corpora

OPERATORS = {
    "language": lambda df: language.identify_languages(
        df, language.train_language_filters(df)
    ),
    "lines": repeated_lines.remove_repeated_lines,
    "near duplicates": near_duplicates.near_duplicate_classes,
    "mix": lambda df: mixing.plan_mix(df, queries.source_weights(df)),
    "shards": lambda df: sharding.assign_shards(df, 3),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, data_root, name):
    docs_df = queries.read_table(spark, str(data_root / "sf0.001"), "documents")
    operator = OPERATORS[name]
    assert sorted(operator(inject_task_failures(docs_df)).collect()) == sorted(
        operator(docs_df).collect()
    )


@pytest.mark.parametrize("name", ["lines", "near duplicates", "mix", "shards"])
def test_shuffle_joins_match_broadcast_joins(spark, data_root, name):
    shuffle_session = spark.newSession()
    shuffle_session.conf.set(BROADCAST_LIMIT, "-1")
    shuffle_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffle_df, broadcast_df = (
        OPERATORS[name](
            queries.read_table(session, str(data_root / "sf0.001"), "documents")
        )
        for session in (shuffle_session, spark)
    )
    assert sorted(shuffle_df.collect()) == sorted(broadcast_df.collect())
    assert "Broadcast" in corpora.get_executed_plan(broadcast_df)
    assert "Broadcast" not in corpora.get_executed_plan(shuffle_df)
