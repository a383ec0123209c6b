"""Extract files, versioned star storage and the shared work folder."""
