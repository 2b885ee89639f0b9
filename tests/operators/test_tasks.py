import subprocess
import sys

from pyspark import cloudpickle

from pairgauge.operators import isotonic


def test_task_function_unpickles_without_package_installed():
    task_function = isotonic._pool_adjacent_violators
    unpickle_script = "import pickle, sys; sys.modules['pairgauge'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(task_function),
        check=True,
    )
