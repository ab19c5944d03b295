"""Most similar sets against all pairs of sets counted one by one."""

import random

import pyarrow as pa
import pytest

from postlake.operators import overlap


@pytest.mark.parametrize("common", [0.04, 2])
def test_only_the_best_others_leave_a_task(monkeypatch, common):
    for name, value in {"ROWS": 7, "COLUMNS": 64, "COMMON": common}.items():
        monkeypatch.setattr(overlap, name, value)
    draw = random.Random(5)
    # Member 0 is in all sets, so all 300 * 299 pairs share someone.
    sets = [{0} | {int(2000 ** draw.random()) for _ in range(draw.randrange(60))} for _ in range(300)]
    table = pa.table({
        "number": list(range(300)), "size": [len(s) + i % 3 for i, s in enumerate(sets)], "members": [list(s) for s in sets],
    })
    size = table["size"].to_pylist()
    expected = set()
    for i, one in enumerate(sets):
        pairs = [(len(one & s) / (size[i] + size[j] - len(one & s)), i, j, len(one & s)) for j, s in enumerate(sets) if i != j]
        last = sorted(pairs, reverse=True)[4][0]
        expected |= {(i, j, n, similarity) for similarity, i, j, n in pairs if similarity >= last}
    found = [tuple(r.values()) for t in overlap.best_others(table, table, 5) for r in t.to_pylist()]
    assert set(found) == expected and len(found) == len(expected) < 300 * 20


@pytest.mark.parametrize("cores", [1, 6, 200])
@pytest.mark.parametrize("least", [0, 1, 40])
def test_sets_are_not_copied_for_each_task(least, cores):
    across, down = overlap.grid(least, cores)
    assert across * down >= 3 * cores and min(across, down) >= least
    assert across + down <= max(2 * least, 4 * cores**0.5 + 2)
