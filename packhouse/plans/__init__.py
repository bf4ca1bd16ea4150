"""Jobs that compose operators and persist their results.

Every job is idempotent and resumable: rerunning after an interruption does only the remaining work.
"""
