import tracemalloc

import numpy as np
import pyarrow as pa

from panelcast.functions.arrays import matrix_to_lists
from panelcast.operators import maps


def measure_tile_mover_peak_bytes(n_clients):
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(2, n_clients))
    positions = {"client_nr": np.arange(n_clients), "x": x, "y": y}
    neighbor_graph = {
        "tile": np.zeros(n_clients, dtype=int),
        "neighbors": matrix_to_lists(rng.integers(n_clients, size=(n_clients, 30))),
        "weights": matrix_to_lists(np.full((n_clients, 30), np.log2(31) / 30)),
    }
    anchors = pa.table(
        {
            "anchor": pa.table(positions).to_struct_array(),
            "is_landmark": np.ones(n_clients, dtype=bool),
        }
    )
    tracemalloc.start()
    try:
        maps._make_tile_optimizer(n_clients, np.array([0.4, 0.2]), seed=1)(
            pa.table(positions | neighbor_graph), anchors
        )
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_optimizing_largest_tile_peaks_at_about_one_kilobyte_per_client():
    assert measure_tile_mover_peak_bytes(maps._TILE_ROWS) < 1_300 * maps._TILE_ROWS
