"""A record, in shared storage, of the requests that a polling run has sent.

Spark repeats a task that fails or whose executor is lost. The repeated task
must not ask again, so every request is noted before it is sent, and its answer
after it came. An earlier request is then answered from the record, or counts
as timed out if its answer was lost with the task.

Attempts of one task follow each other unless Spark speculates; keep
``spark.speculation`` off for polling.
"""

import json
import re
from collections.abc import Callable

Answer = tuple[int | None, str | None]


class SentRequests:
    """Requests recorded below ``root``, any folder that pyarrow can open."""

    def __init__(self, root: str):
        from pyarrow import fs

        self._fs, self._root = fs.FileSystem.from_uri(re.sub("^file:/+", "/", root))

    def once(self, name: str, send: Callable[[], Answer]) -> Answer:
        """The answer to the request ``name``, sent now unless it was sent before."""
        from pyarrow import fs

        path = f"{self._root}/{name}"
        if self._fs.get_file_info(path).type == fs.FileType.File:
            with self._fs.open_input_stream(path) as file:
                noted = file.read()
            return tuple(json.loads(noted)) if noted else (None, None)
        self._fs.create_dir(path.rpartition("/")[0], recursive=True)
        self._write(path, b"")
        answer = send()
        self._write(path, json.dumps(answer).encode())
        return answer

    def _write(self, path: str, content: bytes) -> None:
        with self._fs.open_output_stream(path) as file:
            file.write(content)
