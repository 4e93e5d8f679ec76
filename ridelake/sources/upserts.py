"""Key-based deletes and upserts on stored tables. Only files containing matching keys are rewritten."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from ridelake.operators.lookup import Lookup
from ridelake.session import run_concurrently
from ridelake.sources.store import Transaction


def replace_matching(
    tables: Transaction, table: str, keys: Lookup, rows: DataFrame | None = None
) -> None:
    """Delete rows that match `keys` on all its columns, then insert `rows`, whose keys must be in `keys`."""

    def delete_and_insert(target_df: DataFrame) -> DataFrame:
        unmatched_df = keys.join_to(target_df, keys.rows.columns, "left_anti")
        return (
            unmatched_df
            if rows is None
            else unmatched_df.unionByName(rows, allowMissingColumns=True)
        )

    if rows is not None and table not in tables.tables:
        tables.replace(table, rows)
    elif not keys.is_empty:
        tables.rewrite(table, keys.rows, delete_and_insert)


def delete_matching(tables: Transaction, table: str, keys: DataFrame) -> int:
    """Delete rows that match `keys`, verify that none remain, and return the number deleted."""
    delete_keys = Lookup.of(keys)
    return _delete_rows(
        tables,
        table,
        delete_keys,
        lambda df: delete_keys.join_to(df, keys.columns, "left_anti"),
    )


def delete_marked(
    tables: Transaction,
    table: str,
    key_column: str,
    mark: Callable[[DataFrame], DataFrame],
) -> int:
    """Like `delete_matching`, but delete the rows that `mark` flags in an added boolean column named `doomed`.

    The same predicate locates and filters the files, so stored rows are not shuffled, however many are deleted.
    """
    delete_keys = Lookup.of(mark(tables.read(table)).where("doomed").select(key_column))
    return _delete_rows(
        tables,
        table,
        delete_keys,
        lambda df: mark(df).where("NOT doomed").select(*df.columns),
    )


def _delete_rows(
    tables: Transaction,
    table: str,
    keys: Lookup,
    apply_delete: Callable[[DataFrame], DataFrame],
) -> int:
    if keys.is_empty:
        return 0
    before_df = tables.read(table)
    tables.rewrite(table, keys.rows, apply_delete)
    after_df = tables.read(table)
    count_actions = [
        before_df.count,
        after_df.count,
        keys.join_to(after_df, keys.rows.columns, "left_semi").count,
    ]
    before_count, after_count, undeleted_count = run_concurrently(
        before_df.sparkSession, count_actions
    )
    if undeleted_count:
        raise RuntimeError(
            f"{undeleted_count} rows that should have been deleted remain in {table}"
        )
    return before_count - after_count


def merge_partials(
    tables: Transaction,
    table: str,
    partials: DataFrame,
    key_columns: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    *,
    order: Sequence[str] | None = None,
    within: Column | None = None,
) -> None:
    """Merge new partial aggregates into a result table with the same columns.

    `aggregate` must only combine rows with equal `key_columns`. Output is range-partitioned by `order`, which defaults
    to the key, so that the next merge touches few files. See `Transaction.rewrite` for `within`.
    """
    order = order or key_columns

    def merge_and_sort(df: DataFrame) -> DataFrame:
        return aggregate(df).repartitionByRange(*order).sortWithinPartitions(*order)

    if table in tables.tables:
        tables.rewrite(
            table,
            partials.select(*key_columns),
            lambda df: merge_and_sort(df.unionByName(partials)),
            within,
        )
    else:
        tables.replace(table, merge_and_sort(partials))
