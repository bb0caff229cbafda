"""DataFrame-to-DataFrame operators over position messages, snapshots, routes and history."""
