"""Brute-force reference implementations of the distributed algorithms, and model quality metrics."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cache

import numpy as np
import pandas as pd

from shelfwatch import DEFAULT_RULES


@cache
def trigrams(name: str) -> Counter:
    words = re.sub("[^a-z ]", "", name.lower()).split()
    words = [word for word in words if word not in DEFAULT_RULES.stop_words]
    retailer_indices = [
        i for i, word in enumerate(words) if word in DEFAULT_RULES.retailers
    ]
    for i in retailer_indices[:1]:
        words[i] = words[i][:2].upper()
    letters = "".join(words)
    return Counter(zip(letters, letters[1:], letters[2:]))


def similarity(left: str, right: str) -> int:
    left_grams = trigrams(left)
    right_grams = trigrams(right)
    match_count = sum(
        left_grams[gram] + right_grams[gram]
        for gram in left_grams.keys() & right_grams.keys()
    )
    return math.floor(
        100 * match_count / (0.01 + max(left_grams.total(), right_grams.total())) / 2
    )


def closest_sets(
    memberships: Iterable[tuple], top_k: int, min_shared: int
) -> list[tuple]:
    sets = defaultdict(set)
    for set_id, item in memberships:
        sets[set_id].add(item)
    rows = []
    for set_id, items in sets.items():
        scored = sorted(
            (
                -len(items & other_items) / len(items | other_items),
                -len(items & other_items),
                other_id,
            )
            for other_id, other_items in sets.items()
            if other_id != set_id and len(items & other_items) >= min_shared
        )
        for rank, (neg_jaccard, neg_shared, other_id) in enumerate(scored[:top_k], 1):
            rows.append((set_id, rank, other_id, -neg_shared, -neg_jaccard))
    return rows


def connected_components(edges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    components: list[set[int]] = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]


def price_leaders(prices: pd.DataFrame) -> list[tuple]:
    prices = prices.dropna(subset="shop_id")
    shop_index = {shop: i for i, shop in enumerate(prices.shop_id.unique())}
    num_shops = len(shop_index)
    weights = np.zeros((num_shops, num_shops))
    lead_counts = Counter()
    for _, daily_prices in prices.groupby(["product_id", "scrape_date"]):
        offers = daily_prices.groupby("shop_id").unit_price.min()
        leader = offers.idxmin()
        lead_counts[leader] += 1
        for shop in offers.index[offers > offers.min()]:
            weights[shop_index[shop], shop_index[leader]] += 1
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    pagerank = np.linalg.solve(
        np.eye(num_shops) - 0.85 * transition_matrix.T,
        np.full(num_shops, 0.15 / num_shops),
    )
    return [
        (shop, float(pagerank[i]), lead_counts[shop]) for shop, i in shop_index.items()
    ]


def price_levels(prices: pd.DataFrame) -> list[tuple]:
    log_prices = prices.assign(y=np.log(prices.unit_price))
    mean_log_prices = log_prices.groupby(
        ["product_id", "shop_id"], as_index=False
    ).y.mean()
    shops, products = (
        pd.get_dummies(mean_log_prices[name]) for name in ("shop_id", "product_id")
    )
    num_shops = shops.shape[1]
    design = np.hstack([shops, products]).astype(float)
    penalty = np.diag([1.0] * num_shops + [0.0] * products.shape[1])
    effects = np.linalg.solve(design.T @ design + penalty, design.T @ mean_log_prices.y)
    return [
        (shop, math.exp(effect), int(shops[shop].sum()))
        for shop, effect in zip(shops.columns, effects)
    ]


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the probability that a positive example outscores a negative one; ties count as 0.5."""
    labels = labels.astype(bool)
    differences = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return float((np.sign(differences).mean() + 1) / 2)


def price_error_ratio(listings: pd.DataFrame) -> float:
    """Return the held-out median absolute log error relative to a median training price baseline."""
    held_out = listings[listings.held_out]
    baseline_price = listings[~listings.held_out].price.median()
    model_error, baseline_error = (
        np.log(prediction / held_out.price).abs().median()
        for prediction in (held_out.predicted_price, baseline_price)
    )
    return model_error / baseline_error


def forecast_error_ratio(products: pd.DataFrame) -> float:
    """Return the forecast's mean squared error relative to that of the best constant predictor."""
    outcome = products.undercut.astype(float)
    return ((products.probability - outcome) ** 2).mean() / outcome.var(ddof=0)


def segment_quality(shops: pd.DataFrame) -> tuple[float, float]:
    """Return the share of shops nearest their own centroid and the within-cluster variance share."""
    features = pd.concat(
        [np.log(shops.listings), np.log(shops.typical_price), shops.promo_share], axis=1
    )
    scaled = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = scaled.groupby(shops.segment).mean()
    assigned_sq_dist = (
        (scaled.to_numpy() - centroids.loc[shops.segment].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    return (
        assigned_sq_dist <= nearest_sq_dist + 1e-12
    ).mean(), assigned_sq_dist.sum() / (scaled.to_numpy() ** 2).sum()
