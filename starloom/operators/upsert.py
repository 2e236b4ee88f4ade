"""Set-based table maintenance: upsert and replace-children, as joins.

Parquet tables have no MERGE, so the next version of a table is computed
from the stored rows and the batch and written elsewhere (see
``plans.warehouse``). Keys compare null-safely, so a row whose key holds a
null is matched by the same key again and a rerun does not duplicate it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.latest import latest_per_key

_A = "__in_stored"
_B = "__in_batch"


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"__b_{k}"])
        cond = c if cond is None else cond & c
    return cond


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    batch_order: Sequence[str] | None = None,
) -> DataFrame:
    """Stored rows with the batch applied.

    New keys insert whole batch rows; matched keys take only
    ``update_columns`` from the batch (even when the new value is null);
    other stored rows are kept. When the batch repeats a key, its greatest row
    by ``batch_order`` supplies the values (without an order, the batch must
    hold one row per key).
    """
    cols = stored.columns
    if batch_order:
        batch = latest_per_key(batch, list(keys), list(batch_order))
    b = batch.select(*[F.col(c).alias(f"__b_{c}") for c in cols], F.lit(True).alias(_B))
    a = stored.select(*cols, F.lit(True).alias(_A))
    j = a.join(b, _null_safe_on(a, b, keys), "full_outer")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.when(F.col(_A).isNotNull(), F.col(c)).otherwise(F.col(f"__b_{c}")).alias(c))
        elif c in update_columns:
            out.append(F.when(F.col(_B).isNotNull(), F.col(f"__b_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(F.col(_A).isNotNull(), F.col(c)).otherwise(F.col(f"__b_{c}")).alias(c))
    return j.select(*out)


def upsert_known(
    stored: DataFrame, batch: DataFrame, known: DataFrame, keys: Sequence[str], update_columns: Sequence[str]
) -> DataFrame:
    """``upsert`` of a batch whose rows with stored keys are ``known``: their keys and ``update_columns``.

    Where these are few, neither the stored rows nor the batch are shuffled.
    """
    changes = known.select(*[F.col(k).alias(f"__b_{k}") for k in keys], F.struct(*update_columns).alias(_B))
    found = stored.join(changes, _null_safe_on(stored, changes, keys), "left")
    changed = {c: F.when(F.col(_B).isNotNull(), F.col(_B)[c]).otherwise(F.col(c)) for c in update_columns}
    new = batch.join(changes, _null_safe_on(batch, changes, keys), "left_anti")
    return found.withColumns(changed).select(*stored.columns).unionByName(new.select(*stored.columns))


def without_children(stored: DataFrame, parents: DataFrame, parent_keys: Sequence[str]) -> DataFrame:
    """The stored children of other parents than the given ones; no parent id reaches the driver."""
    return stored.join(parents.select(*parent_keys), list(parent_keys), "left_anti")


def replace_children(
    stored: DataFrame,
    batch_rows: DataFrame,
    batch_parents: DataFrame,
    parent_keys: Sequence[str],
) -> DataFrame:
    """Delete every stored child of the batch's parents, then add the batch's children.

    A parent in the batch that now has no children ends with none. The anti
    join never brings parent ids to the driver.
    """
    parents = batch_parents.select(*parent_keys).distinct()
    return without_children(stored, parents, parent_keys).unionByName(batch_rows.select(*stored.columns))
