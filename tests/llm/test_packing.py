"""Packing against plain best fit, on made-up lengths for which best fit is far from the best."""

from __future__ import annotations

import random

from airpanel.llm import packing


def test_evolved_packings_save_sequences():
    rng = random.Random(1)
    for low, high, saved in ((200, 500, 25), (250, 400, 40)):
        lengths = [rng.randint(low, high) for _ in range(4000)]
        plain = packing._pack(list(range(len(lengths))), lengths, 1024)
        found = packing.evolve(lengths, [], 1024, 16, 3)
        assert sorted(i for s in found for i in s) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in s) <= 1024 for s in found)
        assert -(-sum(lengths) // 1024) <= len(found) <= len(plain) - saved


def test_exchange_keeps_every_piece():
    rng = random.Random(2)
    for _ in range(50):
        lengths = [rng.randint(1, 30) for _ in range(60)]
        room = packing._Room(40)
        room.fit(list(range(40)), lengths)
        loose = room.exchange(list(range(40, 60)), lengths)
        assert sum(lengths[i] for i in loose) <= sum(lengths[40:]) and len(loose) == 20
        assert sorted([i for s in room.all() for i in s] + loose) == list(range(60))
        for free, level in enumerate(room.levels):
            assert all(40 - sum(lengths[i] for i in s) == free for s in level) and bool(level) == bool(room.mask >> free & 1)
