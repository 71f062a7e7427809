"""Pack short string columns together to reduce shuffle size.

Spark uses at least 16 bytes per string field, however short. Packing its strings into one column makes a listing
row less than half the size in every sort and shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

_SEPARATOR = r"'\u001f'"


def transform_packed(
    df: DataFrame,
    exclude_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Pack all string columns except `exclude_cols` into one, apply `transform`, then unpack them.

    `transform` must not read or modify the packed columns. Rows whose strings include a null, the separator or invalid
    UTF-8 fall back to an array, so packing is lossless. Spark cannot prune packed columns: select the needed ones first.
    """
    packed_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in exclude_cols
    ]
    if len(packed_cols) < 2:
        return transform(df)
    other_cols = [f"`{name}`" for name in df.columns if name not in packed_cols]
    packed_cols_sql = ", ".join(f"`{name}`" for name in packed_cols)
    is_packable = f"NOT contains(concat({packed_cols_sql}), {_SEPARATOR}) AND is_valid_utf8(_joined)"
    result = transform(
        df.selectExpr(
            "*", f"concat_ws({_SEPARATOR}, {packed_cols_sql}) AS _joined"
        ).selectExpr(
            *other_cols,
            "_joined",
            f"if({is_packable}, NULL, array({packed_cols_sql})) AS _apart",
        )
    )
    result_cols = [name for name in result.columns if name not in ("_joined", "_apart")]
    select_exprs = {name: f"`{name}`" for name in result_cols} | {
        name: f"_texts[{i}] `{name}`" for i, name in enumerate(packed_cols)
    }
    return result.selectExpr(
        "*", f"coalesce(_apart, split(_joined, {_SEPARATOR})) AS _texts"
    ).selectExpr(
        *(
            select_exprs[name]
            for name in dict.fromkeys([*df.columns, *result_cols])
            if name in select_exprs
        )
    )
