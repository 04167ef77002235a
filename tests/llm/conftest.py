import subprocess
import sys
import zlib

import pytest
from pyspark.serializers import CloudPickleSerializer

# Broadcast variables can only be resolved inside a real worker, so their lookup is stubbed out.
ISOLATED_UNPICKLE_SCRIPT = """
import pathlib, pickle, sys
from pyspark.core import broadcast
broadcast._from_id = lambda number: None
sys.modules["starmart"] = None
for task in pathlib.Path().iterdir():
    pickle.loads(task.read_bytes())
"""


@pytest.fixture(scope="module", autouse=True)
def tasks_carry_their_own_code(tmp_path_factory):
    """Verify that closures a test module sends to workers unpickle without starmart installed."""
    tasks_dir = tmp_path_factory.mktemp("tasks")
    original_dumps = CloudPickleSerializer.dumps

    def dump_and_record(serializer, command):
        pickled = original_dumps(serializer, command)
        if b"tests.llm" not in pickled:
            (tasks_dir / str(zlib.crc32(pickled))).write_bytes(pickled)
        return pickled

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", dump_and_record)
        yield
    subprocess.run(
        [sys.executable, "-c", ISOLATED_UNPICKLE_SCRIPT], cwd=tasks_dir, check=True
    )
