"""Identity resolution for badges and accounts that cannot be linked by employee ID."""
