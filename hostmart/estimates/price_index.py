"""A like-for-like price index that tracks the same listings, so changes in the listing mix do not affect it.

ln(price) is modelled with listing and month fixed effects. Demeaning within each listing removes the listing
effects and leaves one normal equation per month. Tasks compute partial sums of the equation terms, and a system with
one unknown per month is then solved for each room type. This gives the exact least squares solution in a single pass.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hostmart.market.prices import filter_active_priced_listings

_TERMS_SCHEMA = "room_type string, month int, other_month int, overlap double, deviation double, observations bigint"
_INDEX_SCHEMA = "room_type string, month int, observations bigint, price_index double"


def compute_like_for_like_index(panel: DataFrame) -> DataFrame:
    """Compute the index per room type and month, relative to the first month; null if no listings connect the two."""
    price_histories = (
        filter_active_priced_listings(panel)
        .groupBy("room_type", "listing_id")
        .agg(
            expr(
                "collect_list(struct(unix_date(month_start) AS month, ln(price) AS log_price))"
            ).alias("seen")
        )
        .select("room_type", "seen.month", "seen.log_price")
    )
    return (
        price_histories.mapInPandas(_compute_equation_terms, _TERMS_SCHEMA)
        .groupBy("room_type", "month", "other_month")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("overlap", "deviation", "observations")
            )
        )
        .groupBy("room_type")
        .applyInPandas(_solve_price_index, _INDEX_SCHEMA)
        .selectExpr(
            "room_type",
            "date_from_unix_date(month) AS month_start",
            "observations",
            "price_index",
        )
    )


def _compute_equation_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield weighted listing overlaps between months and monthly demeaned log price sums, per batch and room type."""
    for batch in batches:
        for room_type, listings in batch.groupby("room_type"):
            obs_counts = listings["month"].map(len).to_numpy()
            listing_idx = np.repeat(np.arange(len(obs_counts)), obs_counts)
            months, month_idx = np.unique(
                np.concatenate(listings["month"].tolist()), return_inverse=True
            )
            log_prices = np.concatenate(listings["log_price"].tolist())
            demeaned = (
                log_prices
                - (np.bincount(listing_idx, log_prices) / obs_counts)[listing_idx]
            )
            incidence = np.zeros((len(obs_counts), len(months)))
            incidence[listing_idx, month_idx] = 1
            overlap = incidence.T @ (incidence / obs_counts[:, None])
            row_idx, col_idx = overlap.nonzero()
            yield pd.DataFrame(
                {
                    "room_type": room_type,
                    "month": months[row_idx],
                    "other_month": months[col_idx],
                    "overlap": overlap[row_idx, col_idx],
                    "deviation": np.bincount(month_idx, demeaned)[row_idx]
                    * (row_idx == col_idx),
                    "observations": np.bincount(month_idx)[row_idx]
                    * (row_idx == col_idx),
                }
            )


def _solve_price_index(terms: pd.DataFrame) -> pd.DataFrame:
    months = terms[terms["month"] == terms["other_month"]].sort_values("month")
    row_idx, col_idx = (
        np.searchsorted(months["month"], terms[name])
        for name in ("month", "other_month")
    )
    gram = np.diag(months["observations"].to_numpy(float))
    gram[row_idx, col_idx] -= terms["overlap"].to_numpy()
    connected = _find_connected_to_first(gram != 0)[1:]
    month_effects = np.full(len(months), np.nan)
    month_effects[0] = 0
    month_effects[connected] = np.linalg.solve(
        gram[np.ix_(connected, connected)], months["deviation"].to_numpy()[connected]
    )
    return months[["room_type", "month", "observations"]].assign(
        price_index=100 * np.exp(month_effects)
    )


def _find_connected_to_first(adjacency: np.ndarray) -> np.ndarray:
    """Return the sorted indices of the nodes reachable from node 0, using breadth-first search."""
    visited = frontier = np.arange(len(adjacency)) == 0
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~visited
        visited = visited | frontier
    return visited.nonzero()[0]
