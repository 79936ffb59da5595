"""Models for the tests, which note in a file what tasks asked of them."""

import hashlib
import json
import math
from dataclasses import dataclass
from pathlib import Path

from lakeweir.retrieval.models import GenerationSettings, HashingEmbedder


@dataclass(frozen=True)
class RecordingModel:
    """Embeds and completes. It fails with `error` on any text that contains `refuses` or is longer than `limit`."""

    log_path: str
    refuses: str | None = None
    name: str = "recording"
    limit: float = math.inf
    error: type[Exception] = ConnectionError

    def embed(self, texts):
        self._note(texts)
        return HashingEmbedder().embed(texts)

    def complete(self, prompt, settings):
        assert settings == GenerationSettings(1024, 0, 0.5, (), 0, 0)
        self._note([prompt])
        return hashlib.sha256(prompt.encode()).hexdigest()

    def texts(self):
        path = Path(self.log_path)
        return (
            sorted(map(json.loads, path.read_text().splitlines()))
            if path.exists()
            else []
        )

    def _note(self, texts):
        if any(
            len(text) > self.limit or self.refuses and self.refuses in text
            for text in texts
        ):
            raise self.error("made-up outage")
        with open(self.log_path, "ab", buffering=0) as log:
            log.write("".join(json.dumps(text) + "\n" for text in texts).encode())
