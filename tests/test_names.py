"""Every name that a library function reads is defined, also in functions that no other test calls."""

import builtins
import dis
import importlib
import pkgutil
import types

import pytest

import carestack

MODULES = [m.name for m in pkgutil.walk_packages(carestack.__path__, "carestack.")]


def names_read(code):
    """Global names that some code reads, with those of the functions inside it."""
    yield from (i.argval for i in dis.get_instructions(code) if i.opname in ("LOAD_GLOBAL", "LOAD_NAME"))
    for inner in code.co_consts:
        if isinstance(inner, types.CodeType):
            yield from names_read(inner)


@pytest.mark.parametrize("name", MODULES)
def test_names_are_defined(name):
    module = importlib.import_module(name)
    functions = [f for f in vars(module).values() if isinstance(f, types.FunctionType) and f.__module__ == name]
    read = {n for f in functions for n in names_read(f.__code__)}
    assert sorted(n for n in read if not hasattr(module, n) and not hasattr(builtins, n)) == []
