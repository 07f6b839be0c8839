"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, "New directions in nearest
neighbor searching with applications to lattice sieving", 2016).

A filter is a unit vector, and an input passes it if their inner product meets a threshold. Each filter concatenates
one short code word per block, so billions of filters can be searched by scoring a few hundred code words.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

# Filters sharing a code word are correlated and find the same pairs, so use the fewest blocks that still decode fast.
_BLOCK_COUNTS = (2, 4)
_MAX_CODE_WORDS = 512
_MIN_DIMENSIONS, _MAX_DIMENSIONS = 64, 256
_FILTERS_PER_VECTOR = 4
# Expected number of unrelated vectors per filter.
_RANDOM_COLLISION_RATE = 0.02
MIN_VECTORS = 1000
_TRIAL_PAIRS = 2000


@dataclass(frozen=True)
class CapFilters:
    """A set of independent product codes that share a random rotation and a threshold."""

    rotation: np.ndarray
    code_words: int
    threshold: float
    codes: int
    seed: int
    blocks: int = _BLOCK_COUNTS[-1]

    @classmethod
    def design(
        cls,
        dim: int,
        n_vectors: int,
        cosine: float,
        recall: float,
        seed: int,
        collision_rate: float = _RANDOM_COLLISION_RATE,
    ) -> "CapFilters":
        """Build filters with enough codes to reach ``recall`` at similarity ``cosine``.

        ``collision_rate`` is the expected number of vectors per filter for uniformly distributed input.
        Vectors with more than 256 dimensions are projected down to 256.
        """
        input_dim = max(dim, _MIN_DIMENSIONS)
        output_dim = (
            min(input_dim, _MAX_DIMENSIONS) // _BLOCK_COUNTS[-1] * _BLOCK_COUNTS[-1]
        )
        rotation = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((input_dim, output_dim))
        )[0].astype(np.float32)
        cap_fraction = collision_rate / max(n_vectors, MIN_VECTORS)
        for n_blocks in _BLOCK_COUNTS:
            if (
                n_code_words := math.ceil(
                    (_FILTERS_PER_VECTOR / cap_fraction) ** (1 / n_blocks)
                )
            ) <= _MAX_CODE_WORDS:
                break
        filters = cls(
            rotation,
            n_code_words,
            _cap_height(output_dim, cap_fraction),
            1,
            seed,
            n_blocks,
        )
        return replace(filters, codes=math.ceil(filters.codes_for(cosine, recall)))

    def codes_for(self, cosine: float, recall: float) -> float:
        """Estimate the number of codes needed for a pair at similarity ``cosine`` to collide with probability ``recall``.

        After the random rotation, collision probability depends only on the angle, so the estimate uses random
        pairs instead of the data.
        """
        left, orthogonal = np.random.default_rng(self.seed + 1).standard_normal(
            (2, _TRIAL_PAIRS, len(self.rotation))
        )
        left = l2_normalize(left)
        orthogonal = l2_normalize(
            orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        decoded = (self.decode(side, np.ones(_TRIAL_PAIRS)) for side in (left, right))
        left_hits, right_hits = (
            set(zip(*(array.tolist() for array in side))) for side in decoded
        )
        collision_prob = (len({row for row, _ in left_hits & right_hits}) + 1) / (
            _TRIAL_PAIRS + 2
        )
        return math.log1p(-recall) / math.log1p(-collision_prob)

    def decode(
        self, vectors: np.ndarray, code_counts: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter IDs for every filter that each normalized vector passes.

        ``code_counts`` optionally sets the number of codes to use for each row.
        """
        rotated = l2_normalize(
            vectors.astype(np.float32) @ self.rotation[: vectors.shape[1]]
        )
        code_counts = (
            np.full(len(vectors), self.codes) if code_counts is None else code_counts
        )
        matches = [np.zeros((2, 0), np.int64)]
        for code_id in range(math.ceil(code_counts.max(initial=0))):
            active_rows = np.flatnonzero(code_counts > code_id)
            rows, filter_ids = self._list_decode(rotated[active_rows], code_id)
            matches.append((active_rows[rows], filter_ids))
        return tuple(np.hstack(matches))

    def code(self, code_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Generate one code's dimension indices and codebook for each block, scaled so every filter has unit norm."""
        rng = np.random.default_rng((self.seed, code_id))
        block_dims = rng.permutation(self.rotation.shape[1]).reshape(self.blocks, -1)
        codebooks = l2_normalize(
            rng.standard_normal(
                (self.blocks, self.code_words, block_dims.shape[1]), np.float32
            )
        )
        return block_dims, codebooks / math.sqrt(self.blocks)

    def _list_decode(
        self, rotated: np.ndarray, code_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Enumerate matching filters block by block, pruning prefixes whose score upper bound is below the threshold."""
        scores = [
            rotated[:, dims] @ codebook.T for dims, codebook in zip(*self.code(code_id))
        ]
        max_scores = np.array([block_scores.max(axis=1) for block_scores in scores])
        remaining_bounds = max_scores[::-1].cumsum(axis=0)[::-1] - max_scores
        rows = np.arange(len(rotated))
        filter_ids = np.full(len(rows), code_id)
        prefix_scores = np.zeros(len(rows), np.float32)
        for block_scores, remaining_bound in zip(scores, remaining_bounds):
            candidate_scores = prefix_scores[:, None] + block_scores[rows]
            prefix_idx, word_idx = np.nonzero(
                candidate_scores >= (self.threshold - remaining_bound[rows])[:, None]
            )
            rows = rows[prefix_idx]
            prefix_scores = candidate_scores[prefix_idx, word_idx]
            filter_ids = filter_ids[prefix_idx] * self.code_words + word_idx
        return rows, filter_ids


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit L2 norm, leaving zero vectors unchanged."""
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=-1, keepdims=True), np.finfo(np.float32).tiny
    )


def _cap_height(dim: int, cap_fraction: float) -> float:
    """Return the inner product threshold of a spherical cap that covers ``cap_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 20_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dim - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_area, cap_fraction * cumulative_area[-1])]
    )
