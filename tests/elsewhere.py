"""Run queries in a subprocess whose Spark workers cannot import the package."""

import os
import subprocess
import sys
from pathlib import Path

_SCRIPT = """
import pkgutil, sys
package_root, data_dir, *names = sys.argv[1:]
sys.path.insert(0, package_root)
from trackyard.session import build_session
spark = build_session("local[2]", {"spark.checkpoint.dir": "scratch", "spark.sql.shuffle.partitions": "2"})
print(*(len(pkgutil.resolve_name(name)(spark, data_dir).collect()) for name in names))
"""


def count_rows_in_subprocess(work_dir: Path, data_dir: str, *queries) -> list[int]:
    query_names = [f"{query.__module__}:{query.__name__}" for query in queries]
    command = [
        sys.executable,
        "-c",
        _SCRIPT,
        str(Path(__file__).resolve().parents[1]),
        data_dir,
        *query_names,
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    result = subprocess.run(
        command, cwd=work_dir, env=env, capture_output=True, text=True, timeout=900
    )
    assert result.returncode == 0, result.stderr[-3000:]
    return list(map(int, result.stdout.splitlines()[-1].split()))
