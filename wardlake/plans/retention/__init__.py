"""Write-once snapshots."""
