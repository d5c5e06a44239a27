"""Storage for the instrument directory and its derived tables."""
