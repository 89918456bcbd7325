"""Run parameters and tuning knobs shared by the whole library."""

from __future__ import annotations

import datetime as _dt

# Run date used to judge birthdates and age bands when a caller passes none.
# It is a fixed value so that two runs over the same extracts agree exactly.
DEFAULT_AS_OF = _dt.date(2025, 1, 1)

# Load timestamp stamped on every silver row of a run when a caller passes none.
DEFAULT_LOADED_AT = _dt.datetime(2025, 1, 1, 0, 0, 0)

# Session settings (read with spark.conf.get) that tune the join strategy.
# A join side with at most this many rows is broadcast.
BROADCAST_ROWS_KEY = "ledgerline.join.broadcastRows"
BROADCAST_ROWS_DEFAULT = 2_000_000
# A join or ordering key with more rows than this is split across tasks.
HOT_KEY_ROWS_KEY = "ledgerline.skew.hotKeyRows"
HOT_KEY_ROWS_DEFAULT = 2_000_000

# Widest text a warehouse column holds (VARCHAR(50) in the typed layers).
TEXT_WIDTH = 50
