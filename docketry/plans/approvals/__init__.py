"""Reports on approvals and their signatures (visas): signer workload and turnaround time."""
