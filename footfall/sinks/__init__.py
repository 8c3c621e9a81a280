"""Writers for published messages, the archive, the quarantine and text datasets."""
