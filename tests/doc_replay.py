"""Brute-force, request-at-a-time replay of a document-store log used as the expected
result for the distributed document jobs."""

from __future__ import annotations

import json
import re

FIELDS = ["title", "content", "author", "tags", "views", "published", "lang"]


def _obj(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _doc(d):
    return {f: d.get(f) for f in FIELDS}


def replay(rows):
    """Current documents {(index, id): (version, fields)} after the whole log."""
    docs = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        key = (r["index_name"], r["doc_id"])
        action = r["action"].lower()
        body, up = _obj(r["body"]), _obj(r["upsert_body"])
        cur = docs.get(key)
        if action == "index" and body is not None:
            docs[key] = (1 if cur is None else cur[0] + 1, _doc(body))
        elif action == "update" and body is not None and cur is not None:
            merged = dict(cur[1])
            merged.update({f: v for f, v in _doc(body).items() if v is not None})
            docs[key] = (cur[0] + 1, merged)
        elif action == "upsert":
            if cur is not None and body is not None:
                merged = dict(cur[1])
                merged.update({f: v for f, v in _doc(body).items() if v is not None})
                docs[key] = (cur[0] + 1, merged)
            elif cur is None and up is not None:
                docs[key] = (1, _doc(up))
        elif action == "delete":
            docs.pop(key, None)
    return docs


_TERM = re.compile(r"[一-鿿㐀-䶿]|[^\W_一-鿿㐀-䶿]+")


def terms(text):
    return _TERM.findall(text.lower()) if text else []
