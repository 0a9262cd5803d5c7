"""Tables that persist state between runs, and their update logic."""
