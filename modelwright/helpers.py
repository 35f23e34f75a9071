"""Helper modules of a project, importable by its models wherever they run and by no other project's.

Python has one import path and one table of loaded modules per process. So models of only one project at a
time have their helpers on it, and the modules they loaded are forgotten afterwards. On executors
the Python workers of a project are its own: Spark starts separate ones for functions that carry another
environment, and these get the project's archive of helpers only.
"""

from __future__ import annotations

import os
import sys
import threading
import zipfile
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from modelwright.project import Project

_WORKER_MARK = "MODELWRIGHT_HELPERS"


class _Owner:
    """Which project's helpers the process can import at the moment."""

    def __init__(self):
        self.changed = threading.Condition()
        self.project: Project | None = None
        self.threads: list[int] = []
        self.modules: set[str] = set()


_owner = _Owner()


class HelperScope:
    """While any model of the project runs, on one thread or several, its root is first on the import path
    and its archive goes with every function sent to executors. Models of other projects wait."""

    def __init__(self, project: Project):
        self.project = project

    def __enter__(self):
        project = self.project
        if project.project_root is None:
            return self
        me = threading.get_ident()
        with _owner.changed:
            if _owner.project not in (None, project) and me in _owner.threads:
                raise RuntimeError("a model cannot run models of another project that has helper modules")
            _owner.changed.wait_for(lambda: _owner.project in (None, project))
            if _owner.project is None:
                archive, context = project.helper_archive(), project.spark.sparkContext
                _owner.project, _owner.modules = project, set(sys.modules)
                sys.path.insert(0, project.project_root)
                context.environment[_WORKER_MARK] = archive
                # addPyFile would do the same for good, and for every project
                context._python_includes.append(archive)
            _owner.threads.append(me)
        return self

    def __exit__(self, *exc):
        project = self.project
        if project.project_root is None:
            return False
        with _owner.changed:
            _owner.threads.remove(threading.get_ident())
            if not _owner.threads:
                context = project.spark.sparkContext
                context._python_includes.remove(context.environment.pop(_WORKER_MARK))
                if project.project_root in sys.path:
                    sys.path.remove(project.project_root)
                self._forget_modules()
                _owner.project = None
                _owner.changed.notify_all()
        return False

    def _forget_modules(self) -> None:
        root = os.path.join(os.path.abspath(self.project.project_root), "")
        for name in set(sys.modules) - _owner.modules:
            module = sys.modules[name]
            places = [getattr(module, "__file__", None), *getattr(module, "__path__", [])]
            if any(os.path.abspath(place).startswith(root) for place in places if place):
                del sys.modules[name]


def write_helper_zip(root: str, archive: str) -> None:
    """Zip the Python files under ``root`` with directory entries, so folders without an
    ``__init__.py`` still import as namespace packages from the zip."""
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, dirs, files in os.walk(root):
            dirs[:] = [d for d in dirs if not d.startswith((".", "__pycache__"))]
            rel = os.path.relpath(folder, root)
            if rel != ".":
                zf.writestr(rel.replace(os.sep, "/") + "/", "")
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root).replace(os.sep, "/"))
