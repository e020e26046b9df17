"""Fault injection helpers for failing a job at a chosen point."""


class InjectedFailure(Exception):
    """A failure made up for the tests."""


def fail_once_after(monkeypatch, target_class: type, method_name: str) -> None:
    original = getattr(target_class, method_name)

    def call_then_fail(*args):
        original(*args)
        monkeypatch.setattr(target_class, method_name, original)
        raise InjectedFailure

    monkeypatch.setattr(target_class, method_name, call_then_fail)
