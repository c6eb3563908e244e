"""Inject task and job failures to simulate node loss."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark import TaskContext

from fleetgauge.sinks.folders import Folder


class Stopped(Exception):
    """A simulated job failure injected by a test."""


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it has emitted its rows."""

    def emit_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up loss of a task")

    return df.mapInArrow(emit_then_fail, df.schema)


@contextmanager
def stopped_after(moves, finish_next=False):
    """Allow ``moves`` folder moves, then raise ``Stopped``. With ``finish_next``, the failing move still takes effect."""
    original_move = Folder.move_to
    call_counter = count()

    def move_or_fail(folder, target):
        call_index = next(call_counter)
        if call_index < moves + finish_next:
            original_move(folder, target)
        if call_index >= moves:
            raise Stopped

    with patch.object(Folder, "move_to", move_or_fail):
        yield


def simulate_interrupted_runs(tmp_path, job, setup=lambda work_dir: None):
    """Interrupt ``job(work_dir)`` at each folder move in turn, yielding the directory each failed run leaves behind."""
    for moves in count():
        work_dir = tmp_path / f"stopped-{moves}"
        setup(work_dir)
        try:
            with stopped_after(moves):
                job(work_dir)
        except Stopped:
            yield work_dir
        else:
            assert moves > 0, "the job never published anything"
            return
