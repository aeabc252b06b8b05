"""The comparison of centres by a matrix product against plain distances."""

import numpy as np

from playlens.functions.vectors import sq_distances
from playlens.operators import kmeans as KM


def test_same_centres_as_plain_distances(monkeypatch):
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(size=(500, 6)), rng.integers(-2, 3, (500, 6))]) + 1000  # far from the origin, with ties
    centres = np.vstack([x[:3], x[500:507], x[500:502]])
    firsts = np.array([0, 3, 10, 12])
    plain = sq_distances(x, centres)
    measured = []
    monkeypatch.setattr(KM, "sq_distances", lambda some, to: measured.append(len(some)) or sq_distances(some, to))
    nearest, d2 = KM.nearest_centres(x, centres, firsts)
    expected = np.stack([low + plain[:, low:high].argmin(1) for low, high in zip(firsts, firsts[1:])], 1)
    assert (nearest == expected).all()
    assert np.allclose(d2, np.take_along_axis(plain, expected, 1), rtol=1e-12, atol=0)
    assert 0 < sum(measured) < 600  # only ties are measured in full
