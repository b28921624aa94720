"""Brute-force reference for change batches: applies changes one at a time in plain Python,
exactly as the per-row form handlers would, so the set-based Spark plans can be checked."""

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

TRIM = " \t\n\r\x00\x0b"
WS = " \t\n\x0b\f\r"
EMAIL = re.compile(r"^[^@ \t\n\x0b\f\r]+@[^@ \t\n\x0b\f\r]+\.[^@ \t\n\x0b\f\r]+$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
PLAIN = re.compile(r"^-?[0-9]+(\.[0-9]{0,2})?\Z")


def blank(s):
    return s is None or s.strip(TRIM) == ""


def iso_date(s):
    if s is None or not ISO.match(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def email_ok(s):
    return s is not None and EMAIL.match(s) is not None


def dedup(changes):
    seen = {}
    for c in changes:
        seen.setdefault(c["change_id"], c)
    return sorted(seen.values(), key=lambda c: (c["seq"], c["change_id"]))


def booking_fields(c):
    out = []
    e = (c["user_email"] or "").strip(TRIM) if c["user_email"] is not None else None
    if e is None or e == "" or len(e) > 100 or not email_ok(e):
        out.append("bad_email")
    p = c["package_id"].strip(TRIM) if c["package_id"] is not None else None
    try:
        ok = p is not None and re.match(r"^[+-]?[0-9]+$", p) and int(p) >= 1 and int(p) < 2**31
    except ValueError:
        ok = False
    if not ok:
        out.append("bad_package_id")
    if blank(c["package_name"]) or len(c["package_name"]) > 255:
        out.append("bad_package_name")
    if iso_date(c["from_date"]) is None or iso_date(c["to_date"]) is None:
        out.append("bad_date")
    if c["status"] is not None and c["status"] not in ("pending", "confirmed", "cancelled"):
        out.append("bad_status")
    return out


def run_bookings(bk, inv, changes, now):
    table = {r["booking_id"]: dict(r) for r in bk}
    invoiced = {r["booking_id"] for r in inv if r["booking_id"] is not None}
    next_id = max(table) if table else 0
    rejects, applied = {}, []
    for c in dedup(changes):
        op = (c["op"] or "").strip(TRIM).lower()
        if op not in ("create", "update", "delete"):
            rejects[c["change_id"]] = ["unknown_op"]
            continue
        reasons = booking_fields(c) if op in ("create", "update") else []
        key = c["booking_id"]
        if op in ("update", "delete") and (key is None or key not in table):
            reasons.append("unknown_booking")
        if op == "delete" and key is not None and key in invoiced:
            reasons.append("has_invoice")
        if reasons:
            rejects[c["change_id"]] = reasons
            continue
        values = dict(
            user_email=c["user_email"],
            package_id=int(c["package_id"].strip(TRIM)) if op != "delete" else None,
            package_name=c["package_name"],
            from_date=iso_date(c["from_date"]),
            to_date=iso_date(c["to_date"]),
            status=c["status"] if c["status"] is not None else "pending",
        )
        if op == "create":
            next_id += 1
            key = next_id
            table[key] = dict(booking_id=key, created_at=now, **values)
        elif op == "update":
            table[key].update(values)
        else:
            del table[key]
        applied.append((c, op, key))
    return table, rejects, applied


def plain_decimal(s, low=None, high=None, digits=8):
    if s is None or not PLAIN.match(s):
        return None
    try:
        v = Decimal(s)
    except InvalidOperation:
        return None
    if abs(v) >= Decimal(10) ** digits:
        return None
    if low is not None and (v < Decimal(low) or v > Decimal(high)):
        return None
    return v.quantize(Decimal("0.01"))


def invoice_fields(c, booking_ids):
    out = []
    link = c["booking_id"]
    if not (link is None or link == "" or link == "0"):
        try:
            known = int(link) in booking_ids
        except ValueError:
            known = False
        if not known:
            out.append("bad_booking")
    if iso_date(c["invoice_date"]) is None:
        out.append("bad_date")
    if blank(c["customer_name"]) or len(c["customer_name"]) > 255:
        out.append("bad_name")
    e = c["customer_email"].strip(TRIM) if c["customer_email"] is not None else None
    if e is None or not email_ok(e) or len(e) > 255:
        out.append("bad_email")
    if blank(c["package_name"]) or len(c["package_name"]) > 255:
        out.append("bad_package_name")
    bad = plain_decimal(c["package_price"]) is None or plain_decimal(c["total_amount"]) is None
    for f in ("tax", "discount"):
        if c[f] is not None and c[f] != "" and plain_decimal(c[f], "0", "999.99", 3) is None:
            bad = True
    if bad:
        out.append("bad_amount")
    if c["payment_status"] is not None and c["payment_status"] not in ("pending", "paid", "overdue"):
        out.append("bad_status")
    return out


def run_invoices(inv, bk, changes, prefix, now):
    table = {r["invoice_id"]: dict(r) for r in inv}
    booking_ids = {r["booking_id"] for r in bk}
    next_id = max(table) if table else 0
    trailing = [int(m.group(1)) for r in inv for m in [re.search(r"([0-9]+)$", r["invoice_number"] or "")] if m]
    number = max([len(inv)] + trailing)
    rejects, applied = {}, []
    for c in dedup(changes):
        op = (c["op"] or "").strip(TRIM).lower()
        if op not in ("create", "update", "delete"):
            rejects[c["change_id"]] = ["unknown_op"]
            continue
        reasons = invoice_fields(c, booking_ids) if op in ("create", "update") else []
        key = c["invoice_id"]
        if op in ("update", "delete") and (key is None or key not in table):
            reasons.append("unknown_invoice")
        if reasons:
            rejects[c["change_id"]] = reasons
            continue
        if op != "delete":
            link = c["booking_id"]
            values = dict(
                booking_id=None if link in (None, "", "0") else int(link),
                invoice_date=iso_date(c["invoice_date"]),
                customer_name=c["customer_name"],
                customer_email=c["customer_email"],
                package_name=c["package_name"],
                package_price=plain_decimal(c["package_price"]),
                tax=None if c["tax"] is None else (Decimal("0.00") if c["tax"] == "" else plain_decimal(c["tax"])),
                discount=None if c["discount"] is None else (Decimal("0.00") if c["discount"] == "" else plain_decimal(c["discount"])),
                total_amount=plain_decimal(c["total_amount"]),
                payment_status=c["payment_status"] if c["payment_status"] is not None else "pending",
            )
        if op == "create":
            next_id += 1
            number += 1
            key = next_id
            table[key] = dict(invoice_id=key, invoice_number=f"{prefix}{number:04d}", created_at=now, **values)
            applied.append((c, op, key, table[key]["invoice_number"]))
        elif op == "update":
            table[key].update(values)
            applied.append((c, op, key, table[key]["invoice_number"]))
        else:
            applied.append((c, op, key, table[key]["invoice_number"]))
            del table[key]
    return table, rejects, applied
