"""Scalar ``Column -> Column`` builders; all run inside whole-stage codegen."""
