"""The batch stages that move articles from feeds through Bronze, Silver and Gold to the marts."""
