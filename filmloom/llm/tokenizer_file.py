"""A tokenizer's vocabulary file, in a form that can be sent to tasks."""

import hashlib
import os
from dataclasses import dataclass, field
from importlib import metadata
from pathlib import Path

# The library that defines each kind of file.
LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}


@dataclass(frozen=True)
class TokenizerFile:
    """The file's content travels with the tasks, so executors need no copy of their own."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Read a .json or .model file from `folder`, or from the one that TOKENIZER_DIR names."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in LIBRARY_BY_SUFFIX:
            raise ValueError(f"{name} is neither a .json nor a .model file")
        return cls(LIBRARY_BY_SUFFIX[path.suffix], path.read_bytes())

    @property
    def version_digest(self) -> str:
        """A digest that changes whenever the file or its library does."""
        release = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()
