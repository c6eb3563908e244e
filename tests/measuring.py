"""Read shuffle metrics from a report's executed query plans."""

from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame


def count_shuffled_rows(build_report):
    """Return the total shuffle records written by ``build_report()``, across its checkpoints and final result."""
    with patch.object(
        DataFrame, "checkpoint", autospec=True, side_effect=DataFrame.checkpoint
    ) as checkpoint_spy:
        result_df = build_report()
    result_df.collect()
    executed_dfs = [
        result_df,
        *(call.args[0] for call in checkpoint_spy.call_args_list),
    ]
    return sum(
        _shuffle_records_written(df._jdf.queryExecution().executedPlan())
        for df in executed_dfs
    )


def _shuffle_records_written(node):
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return _shuffle_records_written(node.executedPlan())
    if name.endswith("QueryStage"):
        return _shuffle_records_written(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    children = node.children()
    return records_written + sum(
        _shuffle_records_written(children.apply(index))
        for index in range(children.size())
    )
