"""A direct, row-by-row replay of timer commands, used to check the set-based jobs."""

from __future__ import annotations

from worklog.functions.text import WHITESPACE


def py_strip(s):
    return None if s is None else s.strip(WHITESPACE)


def replay_rows(commands):
    """commands: iterable of (timer_id, seq, ts, action, project, description, issue_id).

    Returns (sessions, rejected) as lists of tuples.
    """
    by_timer = {}
    seen = set()
    for c in commands:
        if (c[0], c[1]) in seen:
            continue
        seen.add((c[0], c[1]))
        by_timer.setdefault(c[0], []).append(c)
    sessions, rejected = [], []
    for timer, cmds in by_timer.items():
        cmds.sort(key=lambda c: c[1])
        last_ts = None
        open_ = None
        for timer_id, seq, ts, action, project, desc, issue in cmds:
            if last_ts is not None and ts < last_ts:
                rejected.append((timer_id, seq))
                continue
            last_ts = ts
            if open_ is None:
                name = py_strip(project or "")
                if action == "toggle" and name:
                    open_ = [timer_id, seq, name, issue, py_strip(desc or ""), ts, None]
            else:
                if desc is not None:
                    open_[4] = py_strip(desc)
                open_[6] = ts
                sessions.append(tuple(open_))
                open_ = None
        if open_ is not None:
            sessions.append(tuple(open_))
    return sessions, rejected
