"""JSON persistence for small loyalty card models."""

import json
from dataclasses import asdict

from flowtally.paths import SharedPath


class SavedModel:
    """Base class for dataclass models whose parameters are saved as human-readable JSON."""

    def save(self, path: SharedPath) -> None:
        path.create_text(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, path: SharedPath):
        return cls(**json.loads(path.read_text()))
