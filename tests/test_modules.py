"""Check that no library module references an undefined global name, including on rarely executed code paths."""

import builtins
import importlib
import inspect
import pkgutil
import symtable
from collections.abc import Iterator

import starsift


def iter_global_names(scope: symtable.SymbolTable) -> Iterator[str]:
    """Yield the global names that a scope or its nested scopes reference but do not assign."""
    for symbol in scope.get_symbols():
        if symbol.is_global() and symbol.is_referenced() and not symbol.is_assigned():
            yield symbol.get_name()
    for child_scope in scope.get_children():
        yield from iter_global_names(child_scope)


def test_modules_have_no_undefined_names():
    undefined_names = set()
    for module_info in pkgutil.walk_packages(starsift.__path__, "starsift."):
        if not module_info.name.endswith("__main__"):
            module = importlib.import_module(module_info.name)
            referenced_names = set(
                iter_global_names(
                    symtable.symtable(
                        inspect.getsource(module), module_info.name, "exec"
                    )
                )
            )
            undefined_names |= {
                f"{module_info.name}.{name}"
                for name in referenced_names - {*vars(module), *vars(builtins)}
            }
    assert not undefined_names
