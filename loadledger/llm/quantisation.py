"""Binary encoding of vectors by iterative quantisation (ITQ; Gong and Lazebnik, 2011).

Vectors are L2-normalised, centred and projected onto their principal components. A rotation is
then learned that minimises their distance to the vertices of the binary hypercube, which balances
variance across bits and moves vectors away from the sign boundaries. The signs form the code.

If a code needs more bits than there are components, several rotations with different random
initialisations are concatenated.
"""

import math
from dataclasses import dataclass

import numpy as np

_MAX_COMPONENTS = 128
_ITERATIONS = 30
# In low dimensions all initialisations converge to similar rotations, so later ones stay random.
_LEARNED_ROTATIONS = 8
# Centring widens angles. Clipping the centre to this norm limits the increase to a factor of two.
_MAX_CENTRE_NORM = 0.5
_CALIBRATION_PAIRS = 4000
_MAX_TABLES = 1000


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as binary codes, split into one ``bits``-bit substring per hash table.

    Sufficiently similar vectors have codes within Hamming distance ``radius`` of each other.
    """

    centre: np.ndarray
    planes: np.ndarray
    bits: int
    radius: int = 0

    @property
    def tables(self) -> int:
        return self.planes.shape[1] // self.bits

    def substrings(self, vectors: np.ndarray) -> np.ndarray:
        """Return the code substrings as integers, one row per vector and one column per table."""
        signs = (
            l2_normalize(fold_to_dimensions(vectors, len(self.centre))) - self.centre
        ) @ self.planes > 0
        return signs.reshape(len(vectors), self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two to avoid overflow or underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, leaving zero vectors unchanged."""
    vectors = rescale_vectors(vectors)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 0.5)


def fold_to_dimensions(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Resize vectors to ``dimensions`` by zero-padding, or by wrapping around and summing."""
    padded = np.pad(
        rescale_vectors(vectors), [(0, 0), (0, -vectors.shape[1] % dimensions)]
    )
    return padded.reshape(len(vectors), -1, dimensions).sum(axis=1)


def learn_rotation(projected: np.ndarray, initial_rotation: np.ndarray) -> np.ndarray:
    """Learn the ITQ rotation by alternating binarisation and orthogonal Procrustes updates."""
    rotation = initial_rotation
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = u @ vt
    return rotation


def fit_quantiser(
    sample: np.ndarray, bits: int, threshold: float, recall: float, seed: int
) -> Quantiser:
    """Fit a quantiser with enough hash tables to achieve ``recall`` for pairs at the threshold.

    Recall is measured on synthetic pairs: each pairs a vector from ``sample`` with a copy rotated
    towards another vector until their cosine similarity equals ``threshold``.
    """
    rng = np.random.default_rng(seed)
    sample = l2_normalize(sample)
    centre = sample.mean(axis=0)
    centre *= _MAX_CENTRE_NORM / max(np.linalg.norm(centre), _MAX_CENTRE_NORM)
    components = np.linalg.eigh((sample - centre).T @ (sample - centre)).eigenvectors[
        :, -_MAX_COMPONENTS:
    ]
    projected = (sample - centre) @ components
    num_components = components.shape[1]
    anchors, neighbours = _generate_pairs_at_cosine(threshold, sample, rng)

    planes = np.empty((len(centre), 0))
    has_collision = np.zeros(len(anchors), dtype=bool)
    distances = np.zeros(len(anchors))
    for table in range(_MAX_TABLES):
        while planes.shape[1] < (table + 1) * bits:
            rotation = np.linalg.qr(rng.normal(size=(num_components, num_components))).Q
            if planes.shape[1] < _LEARNED_ROTATIONS * num_components:
                rotation = learn_rotation(projected, rotation)
            planes = np.hstack([planes, components @ rotation])
        table_quantiser = Quantiser(
            centre, planes[:, table * bits : (table + 1) * bits], bits
        )
        table_distances = np.bitwise_count(
            table_quantiser.substrings(anchors) ^ table_quantiser.substrings(neighbours)
        )[:, 0]
        has_collision = has_collision | (table_distances == 0)
        distances = distances + table_distances
        if has_collision.mean() >= recall and table + 1 >= _estimate_random_lsh_tables(
            bits, threshold, recall
        ):
            code_length = (table + 1) * bits
            expected_distance = code_length * math.acos(threshold) / math.pi
            radius = math.ceil(max(1.5 * distances.max(), 3 * expected_distance)) + 1
            return Quantiser(centre, planes[:, :code_length], bits, radius)
    raise ValueError(
        f"a cosine of {threshold} is too low to be searched with binary codes"
    )


def _estimate_random_lsh_tables(bits: int, threshold: float, recall: float) -> float:
    """Estimate the number of tables that random-hyperplane LSH needs to achieve ``recall``.

    Used as a lower bound, since learned hyperplanes may do no better on out-of-sample data.
    """
    miss_probability = 1 - (1 - math.acos(threshold) / math.pi) ** bits
    return (
        math.log(1 - recall) / math.log(miss_probability) if miss_probability > 0 else 1
    )


def _generate_pairs_at_cosine(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    anchors, directions = rng.choice(sample, (2, _CALIBRATION_PAIRS))
    directions = directions + rng.normal(scale=1e-3, size=directions.shape)
    orthogonal = l2_normalize(
        directions - anchors * (anchors * directions).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
