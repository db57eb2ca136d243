"""Freezing runs in a process of its own here, as it does in a worker."""

import subprocess
import sys
from pathlib import Path

WORKER_SCRIPT = """
import gc, weakref
from starcast.functions.workers import freeze_loaded_modules

class Cycle:
    def __init__(self):
        self.itself = self

freeze_loaded_modules()
assert gc.get_freeze_count() > 10 * len(gc.get_objects())
for task in range(5):
    garbage = weakref.ref(Cycle())
    freeze_loaded_modules()
    gc.collect()
    assert garbage() is None
"""


def test_loaded_modules_are_frozen_once_and_the_garbage_of_later_tasks_is_still_collected():
    subprocess.run(
        [sys.executable, "-c", WORKER_SCRIPT],
        check=True,
        cwd=Path(__file__).parents[1],
        timeout=120,
    )
