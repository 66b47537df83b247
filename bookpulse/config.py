"""Thresholds and settings of the health monitor, in one frozen object.

Every job takes a ``HealthConfig``; the defaults are the monitor's standard
rules. Nothing in the library reads the wall clock: "today" and the desk's
clock offset are parameters.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class HealthConfig:
    # Offset of the desks' local clock from UTC, in hours (log dates, log times
    # and tape times are local).
    local_offset_hours: int = 1
    # Band multipliers for in-band depth around mid: depth_125 and depth_150.
    band_narrow: float = 1.25
    band_wide: float = 1.5
    # Rule A2 (spread): anomaly when the deviation from target leaves (-75, 100].
    spread_diff_high: float = 100.0
    spread_diff_low: float = -75.0
    # A spread anomaly only counts as a strike when DWS is above this.
    dws_poor_threshold: float = 0.5
    # Levels per side that the depth-weighted spread looks at.
    dws_levels: int = 10
    # Rule A2 (shallow): fewer levels than this on either side.
    min_layers: int = 10
    # Rule A4 (thin): in-band depth at the narrow band strictly between 0 and this.
    thin_depth: float = 5000.0
    # Displayed-price change, in percent, that raises a price-move alert.
    price_move_pct: float = 25.0
    # An unchanged top of book fires the stale rule on every this-many repeats.
    stale_cycles: int = 3
    # Tape numbers have their own grammar (only '{5}' is expanded, and K/M
    # suffixes drop the trade). True reads tape prices and amounts with the
    # book grammar instead.
    tape_book_grammar: bool = False

    @property
    def offset_seconds(self) -> int:
        return self.local_offset_hours * 3600


DEFAULT = HealthConfig()
