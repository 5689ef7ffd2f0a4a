"""Tests that a state bucket emits rows one page at a time, regardless of micro-batch size."""

from unittest.mock import MagicMock

import pyarrow as pa

from groundswell.streaming import state


def test_each_page_is_emitted_before_the_next_is_processed(monkeypatch):
    monkeypatch.setattr(state, "PAGE_ROWS", 10)
    fold, handle = MagicMock(), MagicMock()
    fold.step.side_effect = lambda _, batch_no, __: ((), (batch_no,))
    handle.getValueState().get.return_value = None
    processor = state._BucketProcessor(
        fold, state.BatchClosePolicy.WITH_TRIGGER, 1, ["key", "batch_no", "aside"]
    )
    processor.init(handle)
    columns = dict.fromkeys(processor._layout.names, [0] * 35) | {"batch_no": range(35)}
    frames = processor._frames(
        processor._advance([pa.record_batch(columns).cast(processor._layout)], 99)
    )
    assert (
        next(frames)["batch_no"].tolist() == list(range(10))
        and fold.step.call_count == 10
    )
    assert [n for frame in frames for n in frame["batch_no"]] == list(range(10, 35))
