"""Relocated stays leave no avoidable double booking. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from innsight.operators import relocation, rooms
from innsight.sources.tables import patched
from tests.conftest import snapshot

DAY = dt.date(2026, 8, 7)


def _overlap(a, b):
    return a[0] < b[1] and a[1] > b[0]


@pytest.mark.parametrize("block_rooms", [1, 250])
def test_moves_are_free_of_clashes_and_none_is_missed(spark, block_rooms):
    rng = random.Random(8)
    stays, links = {}, set()
    for k in range(1, 140):
        d = DAY + dt.timedelta(days=rng.randrange(-8, 25))
        stays[k] = (d, d + dt.timedelta(days=rng.choice([-1, 0, 1, 2, 3, 4, 9])), rng.choice(["Confirmed"] * 6 + ["Cancelled", None]))
        links |= {(k, rng.randint(1, 31)) for _ in range(rng.choice([1, 1, 2]))}
    room = {k: (k % 2 + 1, rng.choice(["Available", "Occupied", "Available", "maintenance ", None])) for k in range(1, 31)}
    t = snapshot(
        spark, reservation=[{"reservation_id": k, "check_in_date": a, "check_out_date": b, "status": s} for k, (a, b, s) in stays.items()],
        reservation_room=[{"reservation_id": s, "room_id": r} for s, r in links for _ in range(1 + s % 2)],
        room=[{"room_id": k, "room_type_id": kind, "status": s} for k, (kind, s) in room.items()])
    got = relocation.relocations(t, DAY, block_rooms=block_rooms).collect()
    present = {r: [(s, *stays[s][:2]) for s, x in links if x == r and stays[s][2] == "Confirmed"] for r in range(1, 32)}
    must = set()
    for r, there in present.items():
        for a in there:
            for b in there:
                if (a[1], a[0]) < (b[1], b[0]) and _overlap(a[1:], b[1:]) and b[1] >= DAY:
                    must.add((b[0], r))
    assert {(m.reservation_id, m.from_room_id) for m in got} == must and len(got) == len(must)
    moved = {r: [(m.reservation_id, m.check_in_date, m.check_out_date) for m in got if m.to_room_id == r] for r in range(1, 32)}
    assert any(moved.values()) and any(m.to_room_id is None for m in got)

    def is_open(r, m):
        others = [x for x in present[r] + moved[r] if x[0] != m.reservation_id or r != m.to_room_id]
        return room[r][0] == room[m.from_room_id][0] and room[r][1] in ("Available", "Occupied") \
            and not any(_overlap(x[1:], (m.check_in_date, m.check_out_date)) for x in others)

    for m in got:
        if m.from_room_id not in room:
            assert m.to_room_id is None
        elif m.to_room_id is None:
            assert not any(is_open(r, m) for r in room)
        else:
            assert is_open(m.to_room_id, m)
    after = t.replace(reservation_room=patched(t.reservation_room, relocation.moved_rooms(spark.createDataFrame(got))))
    kept = {(m.reservation_id, m.from_room_id) for m in got if m.to_room_id is None}
    for p in rooms.double_bookings(after).collect():
        later = max((p.a_in, p.booking_a), (p.b_in, p.booking_b))
        assert later[0] < DAY or (later[1], p.room_id) in kept


def test_nothing_to_move(spark):
    assert relocation.relocations(snapshot(spark), DAY).count() == 0
