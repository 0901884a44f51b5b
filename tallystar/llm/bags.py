"""BagMinHash signatures and exact intersection sizes for multisets (bags) of word shingles."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallystar.llm.arrays import (
    lengths_to_offsets,
    positions_within_runs,
    find_run_starts,
    splitmix64,
)

# The SplitMix64 increment: each Poisson process draws from seed, seed + increment, and so on.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_POINTS_PER_ROUND = 1 << 15
_MATMUL_BLOCK_COLUMNS = 2048


class Multisets(NamedTuple):
    """A batch of ``count`` multisets in sparse coordinate format.

    Bag ``owner[i]`` contains ``element[i]`` with multiplicity ``weight[i]``.
    """

    count: int
    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.add.reduceat(self.weight, find_run_starts(self.owner))

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash per bag. Equal bags have equal hashes."""
        entries = self.element + self.weight.astype(np.uint64) * _SPLITMIX_INCREMENT
        bounds = pairwise([*find_run_starts(self.owner), len(entries)])
        return [xxhash.xxh3_128_digest(entries[start:end]) for start, end in bounds]


def build_shingle_multisets(texts: pa.Array, width: int) -> Multisets:
    """Build a multiset of hashed shingles of ``width`` lowercase words for each text.

    A text with fewer words, including an empty one, produces a single shingle.
    """
    tokens = pc.ascii_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    text_ids = tokens.value_parent_indices().to_numpy()[is_word]

    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(len(words) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(words)) + text_ids * width] = hashes[words.indices.to_numpy()]
    rolling_hashes = padded[:-width]
    for i in range(1, width):
        rolling_hashes = rolling_hashes * _SPLITMIX_INCREMENT + padded[i : i - width]
    n_words = np.bincount(text_ids, minlength=len(texts))
    n_shingles = np.maximum(n_words - width + 1, 1)
    starts = lengths_to_offsets(n_words + width)
    shingles = np.concatenate(
        [np.sort(rolling_hashes[i : i + n]) for i, n in zip(starts, n_shingles)]
    )

    bag_ids = np.repeat(np.arange(len(texts)), n_shingles)
    is_run_start = np.ones(len(shingles), bool)
    is_run_start[1:] = (shingles[1:] != shingles[:-1]) | (bag_ids[1:] != bag_ids[:-1])
    run_starts = np.flatnonzero(is_run_start)
    weights = np.diff(run_starts, append=len(shingles))
    return Multisets(
        len(texts), bag_ids[run_starts], splitmix64(shingles[run_starts]), weights
    )


class _Processes(NamedTuple):
    """Poisson processes and their next points. Each spans ``width`` weight levels of one element.

    The element's weight covers the lowest ``min(covered, width)`` of these levels.
    """

    bag: np.ndarray
    seed: np.ndarray
    point: np.ndarray
    width: np.ndarray
    covered: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        return _Processes(*(field[mask] for field in self))

    def halves(self) -> "_Processes":
        """Split each process. A random half inherits the point; the other samples a later one."""
        half_width = self.width // 2
        random_bits = splitmix64(self.seed + _SPLITMIX_INCREMENT)
        next_point = self.point + _sample_exponential(random_bits) / half_width
        is_upper = (random_bits & 1).astype(bool)
        lower = (
            splitmix64(random_bits ^ 1),
            np.where(is_upper, next_point, self.point),
            half_width,
            self.covered,
        )
        upper = (
            splitmix64(random_bits ^ 2),
            np.where(is_upper, self.point, next_point),
            half_width,
            self.covered - half_width,
        )
        return _Processes(
            *map(np.concatenate, zip((self.bag, *lower), (self.bag, *upper)))
        )


def bag_min_hash(bags: Multisets, signature_size: int) -> np.ndarray:
    """Compute a BagMinHash signature for each bag.

    The probability that two signatures match in a component is the weighted Jaccard similarity of
    their bags.

    This vectorizes Ertl (2018), "BagMinHash - Minwise Hashing Algorithm for Weighted Sets", across
    bags. Weights are discretized into unit levels, which is exact for counts. Each level of an
    element is a Poisson process that assigns points to random components, and each component keeps
    its minimum. Levels are initially grouped into ranges of 1, 1, 2, 4, ..., and a range is split
    in half only while its next point is below the signature's maximum.
    """
    signatures = np.full((bags.count, signature_size), np.inf)
    processes = _init_poisson_processes(bags)
    bag, seed, point = (field[:0] for field in processes[:3])
    while len(processes.bag) or len(bag):
        is_leaf = processes.width == 1
        bag, seed, point = (
            np.concatenate([existing, new[is_leaf]])
            for existing, new in zip((bag, seed, point), processes)
        )
        processes = processes.where(~is_leaf).halves()

        # Small bags need hundreds of points per level, so draw several at once when few levels remain.
        n_draws = int(np.clip(_POINTS_PER_ROUND // max(len(bag), 1), 1, signature_size))
        seeds = (
            seed
            + np.arange(1, n_draws + 1, dtype=np.uint64)[:, None] * _SPLITMIX_INCREMENT
        )
        for random_bits in splitmix64(seeds):
            component = ((random_bits & 0xFFFFFF) * signature_size >> 24).astype(
                np.intp
            )
            np.minimum.at(signatures.ravel(), bag * signature_size + component, point)
            point = point + _sample_exponential(random_bits)

        signature_max = signatures.max(axis=1)
        active_indices = np.flatnonzero(point < signature_max[bag])
        bag, seed, point = (
            bag[active_indices],
            seeds[-1][active_indices],
            point[active_indices],
        )
        processes = processes.where(
            (processes.covered > 0) & (processes.point < signature_max[processes.bag])
        )
    # Round to float32 to hide last-digit differences in log() across CPUs.
    return signatures.astype(np.float32).view(np.uint32)


def _init_poisson_processes(bags: Multisets) -> _Processes:
    n_ranges = 1 + np.frexp(bags.weight - 1)[1]
    start_level = (1 << positions_within_runs(n_ranges)) >> 1
    width = np.maximum(start_level, 1)
    seed = splitmix64(np.repeat(bags.element, n_ranges) ^ start_level.astype(np.uint64))
    covered = np.repeat(bags.weight, n_ranges) - start_level
    bag = np.repeat(bags.owner, n_ranges)
    return _Processes(bag, seed, _sample_exponential(seed) / width, width, covered)


def _sample_exponential(random_bits: np.ndarray) -> np.ndarray:
    """Sample an exponential distribution with mean 1, using the upper 40 bits of each value."""
    return -np.log(((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40)


def compute_lsh_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of each signature to an LSH key. Collisions across bands are negligible."""
    by_band = signatures.reshape(len(signatures), n_bands, -1)
    keys = splitmix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(by_band.shape[2]):
        keys = splitmix64(keys ^ by_band[:, :, row])
    return keys.view(np.int64)


def pairwise_intersection_sizes(bags: Multisets) -> np.ndarray:
    """Compute the multiset intersection size for every pair of bags.

    Numbering the occurrences of an element turns multisets into sets. Items unique to one bag are
    dropped, and the rest form a binary incidence matrix that is multiplied by its transpose in
    column blocks of bounded size.
    """
    occurrence = positions_within_runs(bags.weight).astype(np.uint64)
    items = np.repeat(bags.element, bags.weight) + occurrence * _SPLITMIX_INCREMENT
    # Dictionary codes follow order of first appearance, so each column block involves few bags.
    codes = pa.array(items).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_indices = np.flatnonzero(is_shared[codes])
    shared_indices = shared_indices[np.argsort(codes[shared_indices])]
    bag_ids = np.repeat(bags.owner, bags.weight)[shared_indices]
    block_ids, column = np.divmod(
        (np.cumsum(is_shared) - 1)[codes[shared_indices]], _MATMUL_BLOCK_COLUMNS
    )

    intersections = np.zeros((bags.count, bags.count), np.int64)
    for start, end in pairwise([*find_run_starts(block_ids), len(block_ids)]):
        block_bags, row = np.unique(bag_ids[start:end], return_inverse=True)
        incidence = np.zeros((len(block_bags), column[end - 1] + 1), np.float32)
        incidence[row, column[start:end]] = 1
        intersections[np.ix_(block_bags, block_bags)] += (
            incidence @ incidence.T
        ).astype(np.int64)
    np.fill_diagonal(intersections, bags.sizes())
    return intersections
