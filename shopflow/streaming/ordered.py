"""Per-key custom state that sees each key's events in event-time order.

Rows reach a stateful function unsorted and spread over micro-batches.  Here
each key buffers its rows in state until the event-time watermark passes
them, then hands them, sorted, to a state machine together with the state
it carried from earlier rows.  An event-time timeout at the earliest pending
row (or at the machine's own deadline) calls the key again once the
watermark moves, so rows are released and deadlines fire even when the key
receives nothing new.  Rows arriving behind the watermark are late and are
dropped, as Spark's own stateful operators do.

Built on ``applyInPandasWithState``: one key's buffer and carry live in the
state store (checkpointed, so a restart resumes them), and only one key's
rows are in a Python worker at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

STATE_SCHEMA = "buffer string, carry string"

Machine = Callable[[object, list[dict], dict, int], tuple[list[tuple], dict, int | None]]


def in_event_order(stream: DataFrame, key: str, fields: Sequence[str], time_field: str,
                   order: Sequence[str], machine: Machine, initial: dict, output_schema: str
                   ) -> DataFrame:
    """Run ``machine`` over each key's rows in event-time order.

    ``stream`` must carry a watermark; ``time_field`` holds the event time in
    epoch seconds.  ``machine(key, rows, carry, watermark_s)`` gets the
    released rows sorted by ``order`` and returns (output rows, new carry,
    next deadline in epoch seconds or None).  A key whose buffer is empty and
    whose machine returns an empty carry is dropped from state.
    """
    fields = list(fields)
    order = list(order)
    names = [f.split()[0] for f in output_schema.split(",")]

    def run(key_tuple, batches, state):
        if state.exists:
            buffer_json, carry_json = state.get
            buffer, carry = json.loads(buffer_json), json.loads(carry_json)
        else:
            buffer, carry = [], dict(initial)
        wm_ms = state.getCurrentWatermarkMs()
        wm = wm_ms // 1000 if wm_ms and wm_ms > 0 else None
        for pdf in batches:
            for row in pdf[fields].to_dict("records"):
                row = {k: (None if pd.isna(v) else (v.item() if hasattr(v, "item") else v))
                       for k, v in row.items()}
                if wm is None or row[time_field] * 1000 > wm_ms:
                    buffer.append(row)
        buffer.sort(key=lambda r: tuple((r[c] is not None, r[c]) for c in order))
        if wm is None:
            ready, pending = [], buffer
        else:
            ready = [r for r in buffer if r[time_field] * 1000 <= wm_ms]
            pending = [r for r in buffer if r[time_field] * 1000 > wm_ms]
        out, carry, deadline = machine(key_tuple[0], ready, carry, wm if wm is not None else -1)
        if pending or carry:
            state.update((json.dumps(pending), json.dumps(carry)))
            due = [r[time_field] for r in pending]
            if deadline is not None:
                due.append(deadline)
            if due:
                floor_ms = (wm_ms if wm_ms and wm_ms > 0 else 0) + 1
                state.setTimeoutTimestamp(max(min(due) * 1000, floor_ms))
        else:
            state.remove()
        yield pd.DataFrame(out, columns=names)

    return stream.groupBy(key).applyInPandasWithState(
        run, output_schema, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def rolling_machine(step_time: int = 1, add: float = 10.0) -> Machine:
    """Per-sensor running state for every reading: the first is (its time, its value); each
    later one is (previous state time + ``step_time``, its value + ``add``)."""
    def machine(sensor, rows, carry, wm):
        out = []
        st = carry.get("st")
        for r in rows:
            if st is None:
                st = r["t_us"] // 1_000_000
                out.append((r["event_id"], sensor, st, r["temperature"]))
            else:
                st += step_time
                out.append((r["event_id"], sensor, st, r["temperature"] + add))
        return out, ({"st": st} if st is not None else {}), None
    return machine
