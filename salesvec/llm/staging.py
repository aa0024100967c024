"""Intermediate tables written to the cluster's shared folder."""

from salesvec.session import staged

__all__ = ["staged"]
