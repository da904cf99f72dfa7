"""MinHash signatures of token sets, their LSH band keys, and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit per MinHash sample. Samples shared by two sets cancel in the XOR of their sketches, so
its population count reflects only the samples that differ. More similar sets have fewer differing samples and fewer
collisions, so a few bits per sample estimate a high similarity nearly as well as the full signatures.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import mark_run_starts

# Apply all permutations to one batch of tokens at a time so that the batch stays in the CPU cache.
_TOKENS_PER_BATCH = 1 << 16
# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MIX
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MIX
    return values ^ (values >> np.uint64(31))


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int32)


@dataclass(frozen=True)
class Sketcher:
    """Computes MinHash signatures of length `samples` and compresses them into odd sketches of `bits` bits.

    The first `bands * band_rows` samples also form the LSH bands.
    """

    samples: int = 256
    bands: int = 40
    band_rows: int = 5
    bits: int = 512

    def __post_init__(self) -> None:
        if (
            not 0 < self.bands * self.band_rows <= self.samples
            or self.bits <= 0
            or self.bits % 64
        ):
            raise ValueError(
                "The bands must fit into the samples, and the bits must fill 64-bit words"
            )

    def _salts(self) -> np.ndarray:
        return _mix_bits(np.arange(1, self.samples + 1, dtype=np.uint64) * _STEP)

    def minima(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of each set of 64-bit hashes `tokens[offsets[i]:offsets[i + 1]]`.

        An empty set gets a row of zeros.
        """
        # Tokens are already hashed, so multiplying by an odd number is a sufficient permutation of the odd numbers.
        odd_tokens = tokens.astype(np.uint32) | np.uint32(1)
        factors = self._salts().astype(np.uint32) | np.uint32(1)
        nonempty = np.flatnonzero(np.diff(offsets))
        signatures = np.zeros((len(offsets) - 1, self.samples), np.uint32)
        for batch in np.split(
            nonempty,
            np.flatnonzero(mark_run_starts(offsets[nonempty] // _TOKENS_PER_BATCH)),
        )[1:]:
            values = odd_tokens[offsets[batch[0]] : offsets[batch[-1] + 1]]
            starts = offsets[batch] - offsets[batch[0]]
            permuted = np.empty_like(values)
            batch_minima = np.empty((self.samples, len(batch)), np.uint32)
            for factor, row in zip(factors, batch_minima):
                np.minimum.reduceat(
                    np.multiply(values, factor, out=permuted), starts, out=row
                )
            signatures[batch] = batch_minima.T
        return signatures

    def fold(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH band keys and the odd sketch, packed into 64-bit words, of each signature."""
        n_sets = len(signatures)
        hashes = _mix_bits(signatures + self._salts())
        band_keys = (
            hashes[:, : self.bands * self.band_rows]
            .reshape(n_sets, self.bands, self.band_rows)
            .sum(axis=2)
        )
        bit_indices = (hashes % np.uint64(self.bits)).astype(np.int64) + np.arange(
            n_sets
        )[:, None] * self.bits
        parity = (
            np.bincount(bit_indices.ravel(), minlength=n_sets * self.bits) & 1
        ).astype(bool)
        return band_keys.view(np.int64), np.packbits(parity).view(np.uint64).reshape(
            n_sets, self.bits // 64
        )

    def similarity(self, distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance of two sketches; 0 if half of the bits differ."""
        unsaturated = np.maximum(1 - 2 * distance / self.bits, np.finfo(float).tiny)
        return np.maximum(1 + self.bits / (4 * self.samples) * np.log(unsaturated), 0)

    def band_risk(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share no LSH band (a false negative)."""
        return (1 - similarity**self.band_rows) ** self.bands

    def least_estimate(self, similarity: float, max_miss_rate: float) -> float:
        """Return a threshold that estimates of `similarity` fall below with probability at most `max_miss_rate`.

        Each differing sample flips two random bits of the XOR, which gives the exact Hamming distance distribution.
        """
        distances = np.arange(self.bits + 1)

        def flip_random_bit(pmf: np.ndarray) -> np.ndarray:
            clear_probs = pmf * distances / self.bits
            return np.roll(clear_probs, -1) + np.roll(pmf - clear_probs, 1)

        pmf = (distances == 0).astype(float)
        for _ in range(self.samples):
            pmf = similarity * pmf + (1 - similarity) * flip_random_bit(
                flip_random_bit(pmf)
            )
        max_distance = next(
            distance
            for distance in distances
            if math.fsum(pmf[distance + 1 :]) <= max_miss_rate
        )
        return float(self.similarity(max_distance + 0.5))
