"""SetSketch (Ertl, 2021): a compact sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element draws an exponentially distributed value per register. A register stores the minimum over the set,
quantised on a geometric scale where smaller values map to higher levels. The sketch of a union is therefore the
register-wise maximum, and the probability that two sets match in a register approximates their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from trackloom.llm.arrays import GOLDEN_RATIO_64, mix64, counts_to_segment_ids

REGISTER_TYPE = np.dtype("<u2")

# Base of the geometric scale and rate of the exponential distribution, as used in the paper for 16-bit registers.
_BASE = 1.001
_RATE = 20.0


def compute_sketches(
    elements: np.ndarray, sizes: np.ndarray, num_registers: int
) -> np.ndarray:
    """Compute one row of registers per set from the sets' concatenated element hashes. Empty sets give all zeros.

    Each element generates ascending values with exponential spacing and assigns each to a random register. It stops
    early once it cannot lower any register of its set, so a large set costs about one draw per element.
    """
    minima = np.full((len(sizes), num_registers), np.inf)
    set_ids = counts_to_segment_ids(sizes)
    last_values = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draw_ids = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 4, dtype=np.uint64
        )
        bits = mix64(elements + (draw_ids * GOLDEN_RATIO_64)[:, None])
        spacings = -np.log(((bits >> 24).view(np.int64) + 0.5) / (1 << 40))
        values = last_values + (
            spacings.cumsum(axis=0) if len(draw_ids) > 1 else spacings
        )
        register_idx = (bits & 0xFFFFFF).view(np.int64) * num_registers >> 24
        np.minimum.at(
            minima.ravel(),
            (set_ids * num_registers + register_idx).ravel(),
            values.ravel(),
        )
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_values = values[-1, active]
        num_draws = num_draws + len(draw_ids)
    levels = np.floor(1 - np.log(minima / (_RATE * num_registers)) / np.log(_BASE))
    return levels.clip(0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def estimate_similarity(
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's maximum-likelihood Jaccard similarity and log-likelihood ratio against `threshold`.

    The likelihood models the counts of higher, lower and equal registers, given both set sizes. The ratio compares
    the estimate with the most likely similarity at or above `threshold`.
    """
    num_higher = (left > right).sum(axis=1)
    num_lower = (left < right).sum(axis=1)
    counts = np.stack([num_higher, num_lower, left.shape[1] - num_higher - num_lower])
    relative_sizes = np.stack([left_sizes, right_sizes]) / (left_sizes + right_sizes)

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        mismatch_probs = -np.log1p(
            -(relative_sizes - relative_sizes[::-1] * similarity) * (1 - 1 / _BASE)
        ) / np.log(_BASE)
        probs = np.vstack([mismatch_probs, 1 - mismatch_probs.sum(axis=0)])
        return (counts * np.log(probs.clip(1e-300))).sum(axis=0)

    # The log-likelihood is concave, so ternary search finds its maximum.
    max_similarity = np.minimum(left_sizes, right_sizes) / np.maximum(
        left_sizes, right_sizes
    )
    low = np.zeros(len(max_similarity))
    high = max_similarity
    for _ in range(24):
        third = (high - low) / 3
        is_increasing = log_likelihood(low + third) < log_likelihood(high - third)
        low = np.where(is_increasing, low + third, low)
        high = np.where(is_increasing, high, high - third)
    estimate = (low + high) / 2
    log_ratio = log_likelihood(estimate) - log_likelihood(
        np.maximum(estimate, threshold)
    )
    return estimate, np.where(max_similarity < threshold, np.inf, log_ratio)
