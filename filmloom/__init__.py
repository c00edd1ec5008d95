"""Clean, reconcile and load film data from an encyclopedia, a catalogue and viewer ratings."""

__version__ = "0.1.0"
