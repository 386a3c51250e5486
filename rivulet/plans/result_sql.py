"""DuckDB SQL stating what the queries return, used to test them.

Each ``.sql`` file beside this module computes one result over the tables,
registered as views under their own names. Jobs that first parse a raw feed
reuse a table query over the parsed feed.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The SQL text of ``<name>.sql``, comment lines removed."""
    text = (_HERE / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def _with_view(query: str, view: str, body: str) -> str:
    q = query.strip()
    head = q[:15].upper()
    if head.startswith("WITH RECURSIVE"):
        return f"WITH RECURSIVE {view} AS ({body}),\n{q[len('WITH RECURSIVE'):].lstrip()}"
    if head.startswith("WITH"):
        return f"WITH {view} AS ({body}),\n{q[4:].lstrip()}"
    return f"WITH {view} AS ({body})\n{q}"


def over_parsed_sensor_lines(name: str) -> str:
    """A ``sensor_readings`` query run over the good lines of ``sensor_lines``."""
    body = (
        f"SELECT p.seq, p.id, p.ts_ms, p.temperature, l.arrival_time "
        f"FROM ({load('parsed_sensor_lines')}) p JOIN sensor_lines l ON p.seq = l.seq"
    )
    return _with_view(load(name), "sensor_readings", body)


def over_parsed_people_lines(name: str) -> str:
    """A ``people_events`` query run over the good lines of ``people_lines``."""
    body = (
        f"SELECT p.seq, p.id, p.name, p.score, l.arrival_time "
        f"FROM ({load('parsed_people_lines')}) p JOIN people_lines l ON p.seq = l.seq"
    )
    return _with_view(load(name), "people_events", body)


def parsed_sensor_lines_with_arrival() -> str:
    """Good sensor lines with their arrival time."""
    return (
        f"SELECT p.seq, p.id, p.ts_ms, p.temperature, l.arrival_time "
        f"FROM ({load('parsed_sensor_lines')}) p JOIN sensor_lines l ON p.seq = l.seq"
    )


def parsed_people_lines_with_arrival() -> str:
    """Good people lines with their arrival time."""
    return (
        f"SELECT p.seq, p.id, p.name, p.score, l.arrival_time "
        f"FROM ({load('parsed_people_lines')}) p JOIN people_lines l ON p.seq = l.seq"
    )
