"""Structured Streaming jobs that keep tables current as landed files arrive.

Each job reads a landing folder as a file stream with a declared schema and
folds every micro-batch into a keyed table kept as versioned directories, one
per batch. The stream's checkpoint records which files each batch took, so a
stopped job restarts where it left off; a batch replayed after a failure
finds its version already complete and changes nothing.
"""
