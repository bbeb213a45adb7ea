"""Models trained on fan histories."""
