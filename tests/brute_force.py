"""Brute-force reference implementations of the models in plain Python, for small inputs."""

import math
from collections import defaultdict
from fractions import Fraction

import numpy as np


class ReferenceItemCF:
    """Item-based collaborative filtering using exact arithmetic."""

    def __init__(self, ratings):
        self.by_user = defaultdict(dict)
        self.by_item = defaultdict(dict)
        for user, item, stars in ratings:
            self.by_user[user][item] = self.by_item[item][user] = Fraction(stars)

    def common_raters(self, item_a, item_b):
        return sorted(self.by_item[item_a].keys() & self.by_item[item_b].keys())

    def weight(self, item_a, item_b, mode="diluted"):
        common_users = self.common_raters(item_a, item_b)
        if not common_users:
            return 0.0
        x, y = (
            self._lowered(self.by_item[item], common_users, mode)
            for item in (item_a, item_b)
        )
        if mode == "as_coded":
            norm_product = abs(x[-1] * y[-1])
        else:
            norm_product = math.sqrt(sum(v * v for v in x) * sum(v * v for v in y))
        return (
            round(float(sum(v * w for v, w in zip(x, y)) / norm_product), 9)
            if norm_product
            else 0.0
        )

    def neighbors(self, user, item, k=25, mode="diluted"):
        candidates = [
            (other, self.weight(item, other, mode)) for other in self.by_user[user]
        ]
        return sorted(candidates, key=lambda entry: (-entry[1], entry[0]))[:k]

    def predict(self, user, item, k=25, mode="diluted", default=3.0):
        top_k = [
            (other, round(weight * 1e9))
            for other, weight in self.neighbors(user, item, k, mode)
        ]
        if weighted_sum := sum(
            self.by_user[user][other] * weight for other, weight in top_k
        ):
            return float(weighted_sum / sum(abs(weight) for _, weight in top_k))
        fallback_ratings = self.by_user[user] or self.by_item[item]
        return (
            float(sum(fallback_ratings.values()) / len(fallback_ratings))
            if fallback_ratings
            else default
        )

    @staticmethod
    def _lowered(ratings, common_ids, mode):
        mean = sum(ratings[key] for key in common_ids) / len(
            common_ids if mode == "pearson" else ratings
        )
        return [ratings[key] - mean for key in common_ids]


class ReferenceUserCF(ReferenceItemCF):
    """User-based collaborative filtering that correlates the user with every rater of the item."""

    def mean(self, user):
        return sum(self.by_user[user].values()) / len(self.by_user[user])

    def correlation(self, user, rater):
        common_items = self.by_user[user].keys() & self.by_user[rater].keys()
        if not common_items:
            return 0.0
        x, y = (
            self._lowered(self.by_user[user_id], common_items, "pearson")
            for user_id in (user, rater)
        )
        norm_product = math.sqrt(sum(v * v for v in x) * sum(v * v for v in y))
        return (
            round(float(sum(v * w for v, w in zip(x, y)) / norm_product), 9)
            if norm_product
            else 0.0
        )

    def neighbors(self, user, item, k=25):
        """Return ``(rank, rater, weight, deviation)`` for the top ``k`` positively correlated raters."""
        weights = {
            rater: self.correlation(user, rater)
            for rater in self.by_item[item]
            if rater != user
        }
        ranked = [
            rater
            for rater in sorted(weights, key=lambda rater: (-weights[rater], rater))
            if weights[rater] > 0
        ]
        return [
            (
                rank,
                rater,
                weights[rater],
                float(self.by_item[item][rater] - self.mean(rater)),
            )
            for rank, rater in enumerate(ranked[:k], start=1)
        ]

    def predict(self, user, item, k=25):
        top_k = self.neighbors(user, item, k)
        offset = (
            np.average([row[3] for row in top_k], weights=[row[2] for row in top_k])
            if top_k
            else 0
        )
        return float(self.mean(user)) + offset


def group_vectors_by_role(rows):
    """Build ``{role: {id: vector}}`` from rows of ``role, id, features``."""
    vectors = defaultdict(dict)
    for row in rows:
        vectors[row.role][row.id] = np.array(row.features)
    return vectors


def solve_factors(ratings, fixed_factors, reg=0.3):
    """Solve for each ``id``'s factor vector by ridge regression on ``(id, other id, stars)`` triples."""
    grouped = defaultdict(list)
    for entity_id, other_id, stars in ratings:
        grouped[entity_id].append((fixed_factors[other_id], stars))
    factors = {}
    for entity_id, entries in grouped.items():
        design, stars = map(np.array, zip(*entries))
        ridge = reg * len(entries) * np.eye(design.shape[1])
        factors[entity_id] = np.linalg.solve(
            design.T @ design + ridge, design.T @ stars
        )
    return factors


def compute_mean_loss(ratings, user_factors, item_factors, reg=0.3):
    return np.mean(
        [
            (stars - user_factors[user] @ item_factors[item]) ** 2
            + reg
            * (
                user_factors[user] @ user_factors[user]
                + item_factors[item] @ item_factors[item]
            )
            for user, item, stars in ratings
        ]
    )


def transpose_ratings(ratings):
    return [(item, user, stars) for user, item, stars in ratings]


def max_abs_diff(actual, expected):
    assert actual.keys() == expected.keys()
    return max(np.abs(actual[key] - expected[key]).max() for key in expected)


def find_top_k(queries, corpus, excluded, k):
    """Return the top ``k`` ``(query, rank, id, score)`` rows per query by exhaustive dot-product search."""
    rows = []
    for query, vector in queries.items():
        scores = [
            (key, (vector * corpus[key]).sum())
            for key in corpus
            if (query, key) not in excluded
        ]
        scores.sort(key=lambda entry: (-entry[1], entry[0]))
        rows += [
            (query, rank, *entry) for rank, entry in enumerate(scores[:k], start=1)
        ]
    return sorted(rows)


def root_mean_square(errors):
    return math.sqrt(np.mean(np.square(list(errors))))
