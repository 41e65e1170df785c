"""Brute-force replay of a keyed-store write log, one write at a time, used as the
expected result for the distributed keyed-table jobs."""

from __future__ import annotations

import re

_INT = re.compile(r"^[+-]?[0-9]+\Z")


def _int(v):
    if v is None or not _INT.match(v):
        return None
    n = int(v)
    return n if -(1 << 63) <= n < (1 << 63) else None


def _writes(rows, prefix):
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["key"].startswith(prefix) and r["seq"] not in seen:
            seen.add(r["seq"])
            out.append({**r, "op": r["op"].upper()})
    return out


def counters(rows):
    state, applied = {}, {}
    for w in _writes(rows, "cnt:"):
        k, op, v = w["key"], w["op"], _int(w["value"])
        state.setdefault(k, 0)
        applied.setdefault(k, 0)
        if op == "SET" and v is not None:
            state[k] = v
        elif op == "INCR":
            state[k] += 1
        elif op == "DECR":
            state[k] -= 1
        elif op == "INCRBY" and v is not None:
            state[k] += v
        elif op == "DECRBY" and v is not None:
            state[k] -= v
        else:
            continue
        applied[k] += 1
    return {k: (state[k], applied[k]) for k in state}


def carts(rows):
    state = {}
    for w in _writes(rows, "cart:"):
        key = (w["key"], w["field"])
        op, v = w["op"], w["value"]
        if op == "HSET":
            state[key] = v
        elif op == "HSETNX":
            state.setdefault(key, v)
        elif op == "HDEL":
            state.pop(key, None)
        elif op == "HINCRBY":
            inc, cur = _int(v), state.get(key, "0")
            if inc is not None and _int(cur) is not None:
                state[key] = str(_int(cur) + inc)
    return state


def boards(rows):
    state = {}
    for w in _writes(rows, "board:"):
        key = (w["key"], w["field"])
        if w["op"] == "ZADD":
            state[key] = w["score"]
        elif w["op"] == "ZINCRBY" and w["score"] is not None:
            state[key] = state.get(key, 0.0) + w["score"]
        elif w["op"] == "ZREM":
            state.pop(key, None)
    return state


def lists(rows):
    state = {}
    for w in _writes(rows, "hist:"):
        lst = state.setdefault(w["key"], [])
        op, v = w["op"], w["value"]
        if op == "LPUSH":
            lst.insert(0, v)
        elif op == "RPUSH":
            lst.append(v)
        elif op == "LPOP" and lst:
            lst.pop(0)
        elif op == "RPOP" and lst:
            lst.pop()
        elif op == "LREM":
            try:
                c = int(str(w["field"]).strip())
            except ValueError:
                continue
            idx = [i for i, x in enumerate(lst) if x == v]
            if c > 0:
                idx = idx[:c]
            elif c < 0:
                idx = idx[c:]
            for i in reversed(idx):
                lst.pop(i)
    return state
