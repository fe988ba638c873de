"""A made-up brewery API for tests: deterministic responses per page, no network.

Page 2 times out on its first attempt, page 3 answers 503 once, page 4 always
returns an HTML body with status 200, and page 5 is past the data and empty. A
URL without a page answers with the number that follows ``total-`` in it.
"""

from __future__ import annotations

import json
import os
import tempfile

STATE_DIR = os.path.join(tempfile.gettempdir(), "kegline-fake-api")


def _attempt(url: str) -> int:
    """Attempts so far for ``url``; callers put a fresh token in the URL per test."""
    os.makedirs(STATE_DIR, exist_ok=True)
    path = os.path.join(STATE_DIR, url.replace("/", "_").replace("?", "_").replace("&", "_").replace(":", "_"))
    n = int(open(path).read()) + 1 if os.path.exists(path) else 1
    with open(path, "w") as fh:
        fh.write(str(n))
    return n


def transport(url: str, timeout: float):
    if "page=" not in url:
        return 200, json.dumps({"total": int(url.rsplit("total-", 1)[1])})
    page = int(url.split("page=")[1].split("&")[0])
    n = _attempt(url)
    if page == 2 and n == 1:
        raise TimeoutError("made-up timeout")
    if page == 3 and n == 1:
        return 503, "unavailable"
    if page == 4:
        return 200, "<html>gateway</html>"
    if page >= 5:
        return 200, "[]"
    return 200, json.dumps([{"id": f"p{page}-{i}", "name": f"Brewery {page}-{i}"} for i in range(2)])
