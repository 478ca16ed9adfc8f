"""HyperMinHash (Yu and Weber, 2017): MinHash with each minimum stored as a low-precision float.

The top bits of a hash select a bucket, and the low bits form a fraction from 0 to 1. A bucket's
register stores the leading-zero count of its smallest fraction, plus 1, and the next ten bits.
Small sets leave buckets empty. For LSH banding, densification (Shrivastava, 2017) fills each one
from another bucket and sets the top bit, so the Jaccard estimator still treats it as empty.
"""

from functools import cache
from math import ceil, log

import numpy as np

BUCKET_BITS = 8
N_BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
DENSIFIED_FLAG = 2**15

_MAX_ZEROS = 30
_FRACTION_BITS = 52


def compute_sketches(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one row of 16-bit registers per set of 64-bit hashes (all zeros for an empty set)."""
    flat_indices = np.repeat(np.arange(len(sizes)) * N_BUCKETS, sizes)
    flat_indices += (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
    minima = np.full(len(sizes) * N_BUCKETS, 2**_FRACTION_BITS)
    np.minimum.at(minima, flat_indices, hashes.view(np.int64) & (2**_FRACTION_BITS - 1))
    fractions = np.maximum(minima / 2**_FRACTION_BITS, 0.5 ** (_MAX_ZEROS + 1))
    # An empty bucket has the fraction 1, which encodes to register value 0.
    mantissas, exponents = np.frexp(fractions)
    registers = ((2 * mantissas - exponents) * 2**MANTISSA_BITS).astype(np.uint16)
    return _densify(registers.reshape(-1, N_BUCKETS), sizes)


def estimate_jaccard(registers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Estimate pairwise Jaccard similarity of non-empty sets, correcting for random collisions."""
    is_filled = registers < DENSIFIED_FLAG
    sparse = np.where(is_filled, registers, 0)
    n_matches = np.stack([np.count_nonzero(registers == row, axis=1) for row in sparse])
    empty_mask = (~is_filled).astype(np.float32)
    n_collisions = expected_collisions(sizes[:, None], sizes[None, :])
    return (n_matches - n_collisions) / (N_BUCKETS - empty_mask @ empty_mask.T)


def expected_collisions(first_size: np.ndarray, second_size: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers for two disjoint sets of these sizes."""
    total = first_size + second_size
    return (
        first_size
        / total
        * second_size
        / total
        * np.interp(np.log2(total), *_collision_curve())
    )


def choose_band_layout(threshold: float, max_miss_rate: float) -> tuple[int, int]:
    """Return the count and width of the widest LSH bands that meet the false negative limit.

    A pair with similarity ``threshold`` is missed with probability at most ``max_miss_rate``.
    """
    for width in range(16, 0, -1):
        n_bands = ceil(
            log(max_miss_rate) / log(max(1 - threshold**width, max_miss_rate) - 1e-12)
        )
        if n_bands * width <= N_BUCKETS:
            return n_bands, width
    raise ValueError(
        f"{N_BUCKETS} registers are too few for a threshold of {threshold}"
    )


def _densify(registers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & (sizes > 0)[:, None])
    for source_buckets in _densification_probe_order():
        if len(rows) == 0:
            break
        source_values = registers[rows, source_buckets[buckets]]
        dense[rows, buckets] = source_values | DENSIFIED_FLAG
        rows = rows[source_values == 0]
        buckets = buckets[source_values == 0]
    return dense


@cache
def _densification_probe_order() -> np.ndarray:
    """Return a matrix whose column b is the fixed pseudorandom probe sequence for bucket b."""
    return np.random.default_rng(0).random((N_BUCKETS, N_BUCKETS)).argsort(axis=0)


@cache
def _collision_curve() -> tuple[np.ndarray, np.ndarray]:
    """Tabulate the collision factor that depends only on the total set size, by log2 of that size.

    A bucket's minimum is approximately exponential, with a rate of the set size per bucket. For
    each leading-zero count, this integrates the product of both densities times the register width.
    """
    log_sizes = np.linspace(0, 36, 289)
    rates = 2 ** log_sizes[:, None] / N_BUCKETS
    lower_bounds = 0.5 ** np.arange(1, _MAX_ZEROS + 2)
    probs = np.exp(-rates * lower_bounds) - np.exp(-2 * rates * lower_bounds)
    return (
        log_sizes,
        N_BUCKETS * (rates * lower_bounds * probs).sum(axis=1) / 2**MANTISSA_BITS,
    )
