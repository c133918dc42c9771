"""A plain replay of front-desk requests, one at a time on tables held in memory."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

STATUSES = {s.lower(): s for s in ("Confirmed", "Checked_In", "Completed", "Cancelled")}


def _key(status):
    return None if status is None else status.strip(" ").lower()


class Desk:
    """``tables`` maps names to lists of dicts. They are changed in place."""

    def __init__(self, tables):
        self.t = tables
        self.types = {r["room_type_id"]: r for r in tables["room_type"]}
        self.rooms = {r["room_id"]: r for r in tables["room"]}
        self.stays = {r["reservation_id"]: r for r in tables["reservation"]}
        self.invoices = {r["invoice_id"]: r for r in tables["invoice"]}
        self.guests = {r["customer_id"] for r in tables["guest"]}
        self.staff = {r["staff_id"] for r in tables["staff"]}
        self.room_stays, self.links, self.orders, self.paid = (defaultdict(list) for _ in range(4))
        for r in tables["reservation_room"]:
            if r["reservation_id"] in self.stays:  # rows of deleted stays don't pass to new ones
                self._link(r)
        for r in tables["dining_order"]:
            self.orders[r["reservation_id"]].append(r)
        payments = {}
        for r in tables["payment"]:
            payments[r["payment_id"]] = r
        for r in payments.values():
            self.paid[r["invoice_id"]].append(r["amount"])
        self.next = {n: max((r[k] for r in tables[n]), default=0) + 1
                     for n, k in (("reservation", "reservation_id"), ("invoice", "invoice_id"), ("payment", "payment_id"))}

    def _link(self, row):
        self.room_stays[row["room_id"]].append(row["reservation_id"])
        self.links[row["reservation_id"]].append(row)

    def _new(self, table):
        self.next[table] += 1
        return self.next[table] - 1

    def _free(self, room, d_in, d_out, exclude=None):
        if room not in self.rooms or _key(self.rooms[room]["status"]) in (None, "maintenance"):
            return False
        if d_in is None or d_out is None:
            return True
        for stay in self.room_stays[room]:
            s = self.stays.get(stay)
            if s is None or stay == exclude or _key(s["status"]) in (None, "cancelled") or None in (s["check_in_date"], s["check_out_date"]):
                continue
            if s["check_in_date"] < d_out and s["check_out_date"] > d_in:
                return False
        return True

    def book(self, r):
        if not self._free(r["room_id"], r["check_in"], r["check_out"]):
            return None, "room_unavailable"
        kind = self.types.get(self.rooms[r["room_id"]]["room_type_id"])
        if kind and r["num_guests"] is not None and r["num_guests"] > kind["max_occupancy"]:
            return None, "over_capacity"
        if None in (r["check_in"], r["check_out"], r["num_guests"]) or r["check_out"] <= r["check_in"] \
                or r["customer_id"] not in self.guests or r["staff_id"] not in self.staff:
            return None, "constraint_violation"
        new = self._new("reservation")
        self.stays[new] = {"reservation_id": new, "customer_id": r["customer_id"], "staff_id": r["staff_id"],
                           "check_in_date": r["check_in"], "check_out_date": r["check_out"], "num_guests": r["num_guests"], "status": "Confirmed"}
        self.t["reservation"].append(self.stays[new])
        row = {"reservation_id": new, "room_id": r["room_id"], "rate_applied": kind["base_rate"] if kind else None}
        self.t["reservation_room"].append(row)
        self._link(row)
        return new, None

    def check_out(self, r):
        stay = self.stays.get(r["reservation_id"])
        if stay is None or stay["status"] is None:
            return None, "reservation_not_found"
        if _key(stay["status"]) != "checked_in":
            return None, "not_checked_in"
        nights = None if None in (stay["check_in_date"], stay["check_out_date"]) else (stay["check_out_date"] - stay["check_in_date"]).days
        rows = {(x["room_id"], x["rate_applied"]) for x in self.links[stay["reservation_id"]]}
        rates = [rate for _, rate in rows if rate is not None]
        total = sum(rates, Decimal(0)) * nights if rates and nights is not None else Decimal(0)
        for order in self.orders[stay["reservation_id"]]:
            total += sum((line["price_charged"] or Decimal(0) for line in order["lines"] or ()), Decimal(0))
            if _key(order["order_status"]) == "open":
                order["order_status"] = "Billed"
        new = self._new("invoice")
        self.invoices[new] = {"invoice_id": new, "customer_id": stay["customer_id"], "reservation_id": stay["reservation_id"], "event_id": None,
                              "issue_date": r["submitted_at"], "total_amount": total, "amount_paid": Decimal(0), "status": "Unpaid"}
        self.t["invoice"].append(self.invoices[new])
        stay["status"] = "Completed"
        for row in self.links[stay["reservation_id"]]:
            if row["room_id"] in self.rooms:
                self.rooms[row["room_id"]]["status"] = "Available"
        return new, None

    def pay(self, r):
        invoice, amount = self.invoices.get(r["invoice_id"]), r["amount"]
        if invoice is None:
            return None, "invoice_not_found"
        received = sum((a for a in self.paid[r["invoice_id"]] if a is not None), Decimal(0))
        if amount is not None and amount <= 0:
            return None, "non_positive_amount"
        if amount is not None and received + amount > invoice["total_amount"]:
            return None, "exceeds_balance"
        if amount is None or r["method"] is None:
            return None, "constraint_violation"
        self.paid[r["invoice_id"]].append(amount)
        new, received = self._new("payment"), received + amount
        self.t["payment"].append({"payment_id": new, "invoice_id": r["invoice_id"], "payment_date": r["submitted_at"], "amount": amount, "method": r["method"]})
        invoice["amount_paid"] = received
        invoice["status"] = "Paid" if received >= invoice["total_amount"] else "Partial" if received > 0 else "Unpaid"
        return new, None

    def assign_room(self, r):
        stay = self.stays.get(r["reservation_id"], {"check_in_date": None, "check_out_date": None})
        if not self._free(r["room_id"], stay["check_in_date"], stay["check_out_date"], r["reservation_id"]):
            return None, "room_unavailable"
        if r["reservation_id"] not in self.stays or r["rate_applied"] is None \
                or any(x["room_id"] == r["room_id"] for x in self.links[r["reservation_id"]]):
            return None, "constraint_violation"
        row = {name: r[name] for name in ("reservation_id", "room_id", "rate_applied")}
        self.t["reservation_room"].append(row)
        self._link(row)
        return None, None

    def set_status(self, r):
        stay, new = self.stays.get(r["reservation_id"]), r["new_status"]
        if stay is None:
            return None, "reservation_not_found"
        if new is None:
            return None, "constraint_violation"
        before, stay["status"] = _key(stay["status"]), STATUSES.get(_key(new), new)
        target = {"checked_in": "Occupied", "completed": "Available", "cancelled": "Available"}.get(_key(new))
        if before is not None and before != _key(new) and target:
            for row in self.links[stay["reservation_id"]]:
                room = self.rooms.get(row["room_id"])
                if room and _key(room["status"]) not in (None, "maintenance"):
                    room["status"] = target
        return None, None

    def replay(self, requests):
        """request_seq -> (command, accepted, new_id, reason)."""
        out = {}
        for r in sorted(requests, key=lambda r: r["request_seq"]):
            if r["command"] in ("book", "check_out", "pay", "assign_room", "set_status"):
                new, reason = getattr(self, r["command"])(r)
                out[r["request_seq"]] = (r["command"], reason is None, new, reason)
        return out
