"""Load and repair jobs that validate their input and quarantine invalid records."""
