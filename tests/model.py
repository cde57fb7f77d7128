"""A plain-Python, one-request-at-a-time model of the intake service.

It shares no code with the Spark jobs: it decodes with Python's ``json`` module
and walks the logs in request order, as the service does. Tests compare the
distributed jobs against it. Times are epoch microseconds (UTC).
"""

from __future__ import annotations

import json
import re

MAX_BODY_BYTES = 1 << 20
WHITE_SPACE = {chr(c) for c in (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000)}
ZERO = -62135596800 * 1_000_000  # 0001-01-01T00:00:00Z
TIME_RE = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|([+-])(\d{2}):(\d{2}))")
CARD_RE = re.compile(r"[A-F0-9]{4,7}")


class Obj(list):
    """A JSON object as its ordered (key, value) pairs."""


class Undecodable(Exception):
    pass


def _days_from_civil(y: int, m: int, d: int) -> int:
    y -= m <= 2
    era = (y if y >= 0 else y - 399) // 400
    yoe = y - era * 400
    doy = (153 * (m + (-3 if m > 2 else 9)) + 2) // 5 + d - 1
    doe = yoe * 365 + yoe // 4 - yoe // 100 + doy
    return era * 146097 + doe - 719468


def _days_in_month(y: int, m: int) -> int:
    if m == 2:
        return 29 if (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) else 28
    return 30 if m in (4, 6, 9, 11) else 31


def parse_time(text: str) -> int:
    m = TIME_RE.fullmatch(text)
    if not m:
        raise Undecodable(text)
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    if not (1 <= mo <= 12 and 1 <= d <= _days_in_month(y, mo) and h <= 23 and mi <= 59 and s <= 59):
        raise Undecodable(text)
    frac = (m.group(7) or "")[:6].ljust(6, "0")
    offset = 0
    if m.group(8) != "Z":
        oh, om = int(m.group(10)), int(m.group(11))
        if oh > 23 or om > 59:
            raise Undecodable(text)
        offset = (oh * 60 + om) * 60 * (1 if m.group(9) == "+" else -1)
    secs = _days_from_civil(y, mo, d) * 86400 + h * 3600 + mi * 60 + s - offset
    return secs * 1_000_000 + int(frac)


def _fold(key: str) -> str:
    return key.replace("ſ", "s").replace("K", "k").lower()


def _values(obj: Obj, name: str) -> list:
    return [v for k, v in obj if _fold(k) == name]


def _text(values: list) -> str:
    out = ""
    for v in values:
        if v is None:
            continue
        if not isinstance(v, str):
            raise Undecodable("text")
        out = v
    return out


def _time(values: list) -> int:
    out = ZERO
    for v in values:
        if v is None:
            continue
        if not isinstance(v, str):
            raise Undecodable("time")
        out = parse_time(v)
    return out


def _integer(values: list) -> int:
    out = 0
    for v in values:
        if v is None:
            continue
        if isinstance(v, bool) or not isinstance(v, int) or not -(1 << 63) <= v < (1 << 63):
            raise Undecodable("integer")
        out = v
    return out


def _scans(values: list):
    out = None
    for v in values:
        if v is None:
            out = None
            continue
        if not isinstance(v, list) or isinstance(v, Obj):
            raise Undecodable("scans")
        items = []
        for e in v:
            if e is None:
                items.append(("", ZERO))
            elif isinstance(e, Obj):
                items.append((_text(_values(e, "card_uid")), _time(_values(e, "scanned_at"))))
            else:
                raise Undecodable("scan")
        out = items
    return out


def _reject_constant(name):
    raise Undecodable(name)


def parse_document(body: str) -> Obj:
    """The first JSON value as an object (``null`` gives an empty one)."""
    if body is None or len(body.encode("utf-8")) > MAX_BODY_BYTES:
        raise Undecodable("size")
    text = body.lstrip(" \t\n\r")
    if text.startswith("null"):
        return Obj()
    try:
        value, _ = json.JSONDecoder(object_pairs_hook=Obj, parse_constant=_reject_constant).raw_decode(text)
    except ValueError as exc:
        raise Undecodable("syntax") from exc
    if not isinstance(value, Obj):
        raise Undecodable("not an object")
    return value


def decode_session(body: str) -> dict | None:
    try:
        doc = parse_document(body)
        return {
            "room": _text(_values(doc, "room")),
            "source": _text(_values(doc, "source")),
            "started_at": _time(_values(doc, "started_at")),
            "finished_at": _time(_values(doc, "finished_at")),
            "scans": _scans(_values(doc, "scans")),
        }
    except Undecodable:
        return None


def decode_student(body: str) -> dict | None:
    try:
        doc = parse_document(body)
        return {
            "full_name": _text(_values(doc, "full_name")),
            "course": _integer(_values(doc, "course")),
            "group_name": _text(_values(doc, "group_name")),
            "card_uid": _text(_values(doc, "card_uid")),
            "created_at": _time(_values(doc, "created_at")),
        }
    except Undecodable:
        return None


def go_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and s[i] in WHITE_SPACE:
        i += 1
    while j > i and s[j - 1] in WHITE_SPACE:
        j -= 1
    return s[i:j]


def go_lower(s: str) -> str:
    out = []
    for c in s:
        low = "i" if c == "İ" else c.lower()
        out.append(low if len(low) == 1 else c)
    return "".join(out)


def go_upper(s: str) -> str:
    out = []
    for c in s:
        up = c.upper()
        out.append(up if len(up) == 1 else c)
    return "".join(out)


def valid_card(card: str) -> bool:
    return CARD_RE.fullmatch(go_upper(card)) is not None


def decide_session(body: str):
    """(error or None, normalized request or None)."""
    req = decode_session(body)
    if req is None:
        return "invalid request body", None
    req["room"] = go_lower(go_trim(req["room"]))
    req["source"] = go_lower(go_trim(req["source"]))
    if req["scans"] is not None:
        req["scans"] = [(go_upper(go_trim(c)), t) for c, t in req["scans"]]
    if req["room"] == "":
        return "room is empty", req
    if req["source"] == "":
        return "source is empty", req
    if req["finished_at"] == ZERO:
        return "finished_at is zero", req
    if req["started_at"] == ZERO:
        return "started_at is zero", req
    if req["finished_at"] < req["started_at"]:
        return "finished_at must be greater than or equal to started_at", req
    if not req["scans"]:
        return "scans is empty", req
    if any(not valid_card(c) for c, _ in req["scans"]):
        return "invalid card_uid format", req
    return None, req


def decide_student(body: str):
    req = decode_student(body)
    if req is None:
        return "invalid request body", None
    req["card_uid"] = go_upper(go_trim(req["card_uid"]))
    req["group_name"] = go_trim(req["group_name"])
    if not valid_card(req["card_uid"]):
        return "invalid uid card", req
    if req["group_name"] == "":
        return "group name empty", req
    if not 1 <= req["course"] <= 4:
        return "invalid course", req
    if req["full_name"] == "":
        return "full name empty", req
    return None, req


def distinct_log(rows):
    """rows: iterable of (request_id, received_at, body); one per request_id, in order."""
    seen = {}
    for rid, received, body in rows:
        seen.setdefault(rid, (rid, received, body))
    return [seen[k] for k in sorted(seen)]


def roster_holders(students) -> dict[str, int]:
    """students: iterable of (id, card_uid); card -> lowest id."""
    out: dict[str, int] = {}
    for sid, card in students:
        if card is not None and (card not in out or sid < out[card]):
            out[card] = sid
    return out


def replay(session_log, student_log, students, max_student_id, max_session_id, max_event_id, now,
           sessions_only=False, students_only=False):
    """Run both logs one request at a time in request_id order.

    Returns outcomes {request_id: dict} and new rows for the three tables.
    With ``sessions_only``/``students_only`` each log is decided alone.
    """
    holders = roster_holders(students)
    claimed = dict(holders)
    merged = []
    if not students_only:
        merged += [("session", r) for r in distinct_log(session_log)]
    if not sessions_only:
        merged += [("student", r) for r in distinct_log(student_log)]
    merged.sort(key=lambda x: x[1][0])
    outcomes, new_students, new_sessions, new_events = {}, [], [], []
    for kind, (rid, _received, body) in merged:
        if kind == "student":
            error, req = decide_student(body)
            if error is None and req["card_uid"] in claimed:
                outcomes[rid] = {"kind": kind, "code": 409,
                                 "error": "student with this card_uid already exists"}
                continue
            if error is not None:
                outcomes[rid] = {"kind": kind, "code": 400, "error": error}
                continue
            max_student_id += 1
            created = now if req["created_at"] == ZERO else req["created_at"]
            new_students.append((max_student_id, req["full_name"], req["course"], req["group_name"],
                                 req["card_uid"], created))
            claimed[req["card_uid"]] = max_student_id
            if not students_only:
                holders[req["card_uid"]] = max_student_id
            outcomes[rid] = {"kind": kind, "code": 201, "error": None}
        else:
            error, req = decide_session(body)
            if error is not None:
                outcomes[rid] = {"kind": kind, "code": 400, "error": error}
                continue
            max_session_id += 1
            new_sessions.append((max_session_id, req["room"], req["source"], req["started_at"],
                                 req["finished_at"], now))
            saved, missing = 0, []
            for card, at in req["scans"]:
                if card in holders:
                    max_event_id += 1
                    saved += 1
                    new_events.append((max_event_id, max_session_id, holders[card], card, at, now))
                else:
                    missing.append(card)
            outcomes[rid] = {"kind": kind, "code": 201, "error": None, "session_id": max_session_id,
                             "saved_events": saved, "not_found_cards": missing}
    return outcomes, new_students, new_sessions, new_events


def apply_deletions(requests, students, sessions, events):
    """Sequentially apply (request_id, session_id, student_id) deletion requests.

    students/sessions: lists of ids (may repeat); events: (id, session_id, student_id).
    Returns results {request_id: (target, target_id, result, removed)} and the
    remaining ids.
    """
    students = list(students)
    sessions = list(sessions)
    events = list(events)
    results = {}
    for rid, session_id, student_id in sorted(requests):
        if session_id is not None:
            if session_id in sessions:
                removed = {e[0] for e in events if e[1] == session_id}
                sessions = [s for s in sessions if s != session_id]
                events = [e for e in events if e[1] != session_id]
                results[rid] = ("session", session_id, "deleted", len(removed))
            else:
                results[rid] = ("session", session_id, "not found", 0)
        else:
            if student_id not in students:
                results[rid] = ("student", student_id, "not found", 0)
            elif any(e[2] == student_id for e in events):
                results[rid] = ("student", student_id, "refused", 0)
            else:
                students = [s for s in students if s != student_id]
                results[rid] = ("student", student_id, "deleted", 0)
    return results, students, sessions, events
