"""Block momentum makes up for averaging many tasks."""

import numpy as np
import pyarrow as pa

from clickwise.operators import towers


def test_block_momentum_reaches_the_goal_in_fewer_epochs():
    # Each average covers a twentieth of the way that is left.
    def epochs(tasks):
        flat, speed, n = np.zeros(3), 0.0, 0
        while np.abs(flat - 1).max() > 0.05:
            flat, speed = towers.advance(flat, flat + 0.05 * (1 - flat), speed, tasks)
            n += 1
        return n

    assert epochs(20) < epochs(1) / 2
    assert np.array_equal(towers.advance(np.zeros(3), np.ones(3), np.full(3, 9.0), 1)[0], np.ones(3))


def test_many_tasks_take_short_steps_further():
    assert towers.step_size(1e-4, 1) == 1e-4
    assert np.isclose(towers.step_size(1e-4, 16), 4e-4)
    assert towers.step_size(1e-3, 100) == towers.LONG_STEP
    assert towers.step_size(7e-3, 24) == 7e-3


def test_packed_rows_are_read_back():
    rows = pa.array([[1.0, -2.5], [0.0, 3.0], [4.0, 0.5]])
    assert towers.matrix(towers.packed(rows), 2).tolist() == rows.to_pylist()
    assert towers.matrix(towers.packed(rows)[1:], 2).tolist() == rows.to_pylist()[1:]
    assert towers.matrix(towers.packed(pa.array([[], []], pa.list_(pa.float64()))), 0).shape == (2, 0)
