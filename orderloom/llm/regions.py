"""Data-dependent locality-sensitive filters (after Andoni and Razenshteyn, "Optimal data-dependent hashing for
approximate near neighbors", 2015).

Embeddings often share a dominant direction, which skews the filters aligned with it. Each dense cluster becomes a
region: a spherical cap in which vectors are filtered by the direction of their residual from the centre. Residuals
are evenly distributed, which removes the skew. A vector is assigned to the smallest region that contains it and is
replicated to any smaller region that could contain a neighbour, so every close pair is filtered in a common region.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

from orderloom.llm.caps import MIN_VECTORS, CapFilters, l2_normalize

# Vectors in clusters beyond this limit stay in their existing filters, where they are compared in tiles.
_MAX_REGIONS = 63
# Filters are sized so that this many unrelated sample vectors rarely collide in one.
_OVERSIZE_FACTOR = 8
_REFINEMENT_STEPS = 6
# A region's radius as a multiple of its median member angle, and its upper bound as a fraction of the parent's radius.
_WIDENING, _NARROWING = 1.4, 0.8
_MAX_RADIUS = math.radians(85)
# Numerical precision of angles near 0.
_TOLERANCE = 1e-6
# A close pair's residuals are less similar than the pair itself. Allowing more collisions keeps the filter count low.
_RANDOM_COLLISIONS_PER_FILTER = 24
_OFFSET_COSINES = np.array([0.5, 0.6, 0.7, 0.8, 0.9, 0.97])


@dataclass(frozen=True)
class Region:
    """A spherical cap of ``radius`` around ``centre``, its filters, and the number of ``codes`` needed per cosine."""

    centre: np.ndarray
    radius: float
    filters: CapFilters
    codes: np.ndarray

    def decode(
        self, unit_vectors: np.ndarray, angles: np.ndarray, max_angle: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row indices, filter ids and replica flags, given each row's angle from the centre.

        Near the centre, a neighbour's residual can point in any direction. These core vectors share filter 0 instead,
        and all vectors within ``max_angle`` of the core are replicated to it.
        """
        core_radius = math.asin(
            min(1, math.sqrt((1 - math.cos(max_angle)) / (1 - _OFFSET_COSINES[0])))
        )
        inner_rows = np.flatnonzero(angles <= min(core_radius, self.radius) + max_angle)
        outer_rows = np.flatnonzero(
            (angles > core_radius) & (self.radius > core_radius)
        )
        outer_angles = angles[outer_rows]
        # The angle from the centre at which a neighbour's residual can differ the most.
        worst_angles = np.clip(
            np.arccos(np.clip(np.cos(outer_angles) / math.cos(max_angle), -1, 1)),
            core_radius,
            math.pi / 2,
        )
        min_cosines = (
            math.cos(max_angle) - np.cos(outer_angles) * np.cos(worst_angles)
        ) / np.maximum(np.sin(outer_angles) * np.sin(worst_angles), _TOLERANCE**2)
        residuals = unit_vectors[outer_rows] - np.cos(outer_angles)[
            :, None
        ] * _pad_vectors(self.centre, unit_vectors.shape[1])
        rows, filter_ids = self.filters.decode(
            residuals,
            np.exp(np.interp(min_cosines, _OFFSET_COSINES, np.log(self.codes))),
        )
        is_replica = np.append(
            angles[inner_rows] > min(core_radius, self.radius),
            outer_angles[rows] > self.radius,
        )
        return (
            np.append(inner_rows, outer_rows[rows]),
            np.append(np.zeros_like(inner_rows), filter_ids + 1),
            is_replica,
        )


@dataclass(frozen=True)
class FilterPlan:
    """Regions by ascending radius, filters for the ``rest`` of the sphere, and the maximum match angle (``reach``)."""

    regions: tuple[Region, ...]
    rest: CapFilters
    reach: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        dimensions: int,
        num_vectors: int,
        cosine: float,
        recall: float,
        seed: int,
    ) -> "FilterPlan":
        """Fit regions to a ``sample`` of the ``num_vectors`` unit vectors. The sample affects cost, but not recall."""

        @cache
        def design_filters(size: int) -> tuple[CapFilters, np.ndarray]:
            filters = CapFilters.design(
                dimensions, size, cosine, recall, seed, _RANDOM_COLLISIONS_PER_FILTER
            )
            return filters, np.array(
                [
                    filters.codes_for(similarity, recall)
                    for similarity in _OFFSET_COSINES
                ]
            )

        probe_filters = CapFilters.design(dimensions, len(sample), cosine, recall, seed)
        regions = []
        queue = [(sample, sample, math.pi)]
        while queue and len(regions) < _MAX_REGIONS:
            for centre, radius, members in _find_dense_clusters(
                probe_filters, *queue.pop(0)
            ):
                # Regions of similar size share the same cached filters.
                size_shift = round(math.log2(len(sample) / len(members)))
                regions.append(
                    Region(
                        centre,
                        radius,
                        *design_filters(max(num_vectors >> size_shift, MIN_VECTORS))
                    )
                )
                queue.append(
                    (members, members - np.outer(members @ centre, centre), radius)
                )
        sorted_regions = sorted(
            regions[:_MAX_REGIONS], key=lambda region: region.radius
        )
        fallback_filters = CapFilters.design(
            dimensions, num_vectors, cosine, recall, seed
        )
        return cls(
            tuple(sorted_regions), fallback_filters, math.acos(cosine) + _TOLERANCE
        )

    def decode(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row indices, filter ids and replica flags for all vectors. Two replicas need not be compared."""
        unassigned = np.arange(len(unit_vectors))
        assignments = []
        for region_id, region in enumerate(self.regions, 1):
            unit_vectors = _pad_vectors(unit_vectors, len(region.centre))
            angles = _compute_angles(
                unit_vectors[:, : len(region.centre)], region.centre
            )[unassigned]
            is_near = angles <= region.radius + self.reach
            rows, filter_ids, is_replica = region.decode(
                unit_vectors[unassigned[is_near]], angles[is_near], self.reach
            )
            assignments.append(
                (
                    unassigned[is_near][rows],
                    filter_ids * (_MAX_REGIONS + 1) + region_id,
                    is_replica,
                )
            )
            unassigned = unassigned[angles > region.radius]
        rows, filter_ids = self.rest.decode(unit_vectors[unassigned])
        assignments.append(
            (
                unassigned[rows],
                filter_ids * (_MAX_REGIONS + 1),
                np.zeros(len(rows), bool),
            )
        )
        return tuple(map(np.concatenate, zip(*assignments)))


def _find_dense_clusters(
    probe_filters: CapFilters,
    unit_vectors: np.ndarray,
    directions: np.ndarray,
    parent_radius: float,
) -> Iterator[tuple[np.ndarray, float, np.ndarray]]:
    """Yield the centre, radius and members of clusters seeded from filters that match too many ``directions``."""
    rows, filter_ids = probe_filters.decode(directions)
    filter_indices = np.unique(filter_ids, return_inverse=True)[1]
    is_unassigned = np.ones(len(unit_vectors), bool)
    for _ in range(_MAX_REGIONS):
        filter_sizes = np.bincount(filter_indices, is_unassigned[rows], minlength=1)
        if filter_sizes.max() < _OVERSIZE_FACTOR:
            return
        members = seeds = rows[
            is_unassigned[rows] & (filter_indices == filter_sizes.argmax())
        ]
        # The filter covers only one side of the cluster. The mean moves toward the true centre as members are added.
        for _ in range(_REFINEMENT_STEPS):
            centre = l2_normalize(unit_vectors[members].sum(axis=0))
            angles = _compute_angles(unit_vectors, centre)
            radius = min(
                _WIDENING * float(np.median(angles[members])) + _TOLERANCE, _MAX_RADIUS
            )
            members = np.union1d(
                seeds, np.flatnonzero(is_unassigned & (angles <= radius))
            )
        is_unassigned[members] = False
        if radius < _NARROWING * parent_radius:
            yield centre, radius, unit_vectors[members]


def _compute_angles(unit_vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(unit_vectors @ centre, -1, 1))


def _pad_vectors(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Right-pad vectors with zeros if they are shorter than ``dimensions``."""
    pad_width = dimensions - vectors.shape[-1]
    return (
        np.pad(vectors, [(0, 0)] * (vectors.ndim - 1) + [(0, pad_width)])
        if pad_width > 0
        else vectors
    )
