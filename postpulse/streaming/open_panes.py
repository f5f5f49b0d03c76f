"""When panes of live data enter and leave sliding windows, for stateful processors.

A window closes when the watermark passes its end.  What a pane holds is stored once and needed
until the last window that covers it has closed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from postpulse.functions import time as tm


def pane_keeper(size_ms: int, hop_ms: int) -> type[StatefulProcessor]:
    """The base of processors that keep panes and are woken when a window over one of them closes.

    The class is built inside this function so that it is shipped to the Python workers by value.
    """
    pane_ms = tm.pane_size(size_ms, hop_ms)

    class PaneKeeper(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            self.due = handle.getValueState("due", "at long")

        def wake(self, first_pane: int, watermark: int) -> None:
            """Set the timer to the first window end after the watermark that concerns a pane from ``first_pane`` on."""
            first_end = -(-(first_pane + pane_ms - size_ms) // hop_ms) * hop_ms + size_ms
            at = max(first_end, watermark // hop_ms * hop_ms + hop_ms)
            if self.due.exists():
                before = int(self.due.get()[0])
                if before <= at:
                    return
                self.handle.deleteTimer(before)
            self.handle.registerTimer(at)
            self.due.update((at,))

        def woken(self, timerValues) -> tuple[int, int]:
            """The watermark, and the first window end that was not closed before."""
            due = int(self.due.get()[0])
            self.due.clear()
            return timerValues.getCurrentWatermarkInMs(), due

        def needed(self, panes: pd.Series, watermark: int) -> pd.Series:
            """Whether a window that is still open covers the pane."""
            return panes // hop_ms * hop_ms + size_ms > watermark

        def closed(self, rows: pd.DataFrame, due: int, watermark: int) -> pd.DataFrame:
            """The rows of panes in windows that close now, with the ends of the first and the last of these."""
            first = (-(-(rows["pane"] + pane_ms - size_ms) // hop_ms) * hop_ms + size_ms).clip(lower=due)
            last = (rows["pane"] // hop_ms * hop_ms + size_ms).clip(upper=watermark // hop_ms * hop_ms)
            return rows.assign(first_end=first, last_end=last)[first <= last]

        def close(self) -> None:
            pass

    return PaneKeeper
